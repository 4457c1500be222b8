WITH by_code AS (
    SELECT date, pkgName, type_code, count(DISTINCT tdid) AS users FROM app_usage
    WHERE type_code IS NOT NULL
    GROUP BY ALL
),
by_package AS (
    SELECT date, pkgName, count(DISTINCT appHash) AS hash_num, count(DISTINCT tdid) AS cover_num
    FROM app_usage
    GROUP BY ALL
)
SELECT date, pkgName, list(type_code ORDER BY type_code) AS codes, hash_num, cover_num,
    first(type_code ORDER BY users DESC, type_code) AS main_code,
    bool_or(NOT contains(type_code, 'T2')) AS mixed
FROM by_code JOIN by_package USING (date, pkgName)
GROUP BY date, pkgName, hash_num, cover_num
HAVING bool_or(contains(type_code, 'T2')) AND (count(*) > 1 OR hash_num > 1)
