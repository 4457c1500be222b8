SELECT type_code, pkgName, count(DISTINCT tdid) AS cover_num, user_num,
    count(DISTINCT tdid) / nullif(user_num, 0) AS coverage, date
FROM ${game_rows} JOIN ${panel_size} USING (date)
WHERE pkgName IS NOT NULL
GROUP BY type_code, pkgName, user_num, date
