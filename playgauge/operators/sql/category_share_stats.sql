SELECT type_code, avg(type_ratio) AS type_ratio_m, var_samp(type_ratio) AS type_ratio_v, date
FROM ${user_category_share}
GROUP BY ALL
