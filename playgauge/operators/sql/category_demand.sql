SELECT * EXCLUDE (date), date
FROM ${category_profile_stats} FULL JOIN ${category_share_stats} USING (type_code, date)
