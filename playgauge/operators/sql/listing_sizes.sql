SELECT date, month, type_code, pkgName,
    count(DISTINCT tdid) FILTER (is_active) AS active_num, count(DISTINCT tdid) AS cover_num
FROM ${game_rows} JOIN ${months} USING (date)
WHERE tdid IS NOT NULL AND pkgName IS NOT NULL
GROUP BY ALL
