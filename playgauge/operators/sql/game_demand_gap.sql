WITH owners AS (
    SELECT DISTINCT date, type_code, pkgName, tdid, true AS inside
    FROM ${game_rows} JOIN ${user_game_profile} USING (date, tdid)
    WHERE pkgName IS NOT NULL
),
sides AS (
    SELECT date, type_code, pkgName,
        CASE WHEN inside THEN game_num END AS x, CASE WHEN inside IS NULL THEN game_num END AS y
    FROM (SELECT DISTINCT date, type_code, pkgName FROM owners)
    JOIN ${category_audience} USING (date, type_code)
    JOIN ${user_game_profile} USING (date, tdid)
    LEFT JOIN owners USING (date, type_code, pkgName, tdid)
)
SELECT date, type_code, pkgName, count(x) AS in_num, count(y) AS out_num,
    avg(x) AS in_mean, avg(y) AS out_mean,
    (avg(x) - avg(y)) / nullif(sqrt(var_samp(x) / count(x) + var_samp(y) / count(y)), 0) AS t_value
FROM sides
GROUP BY ALL
