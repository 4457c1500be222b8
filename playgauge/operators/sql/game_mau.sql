SELECT type_code, pkgName, count(DISTINCT tdid) AS active_num, user_num,
    count(DISTINCT tdid) / nullif(user_num, 0) AS mau, date
FROM ${game_rows} JOIN ${panel_size} USING (date)
WHERE is_active AND pkgName IS NOT NULL
GROUP BY type_code, pkgName, user_num, date
