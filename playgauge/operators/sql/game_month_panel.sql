WITH labels AS (SELECT date, type_code, pkgName, min(type) AS type FROM ${game_rows} GROUP BY ALL)
SELECT *
FROM ${game_performance}
JOIN labels USING (date, type_code, pkgName)
LEFT JOIN ${game_demand} USING (date, pkgName)
LEFT JOIN ${category_demand} USING (date, type_code)
