WITH app_usage AS ${loaded_usage},
sorted AS (
    SELECT 'perf/' || date || 'perf.csv' AS file, * FROM ${game_performance}
    UNION ALL BY NAME SELECT 'mau/' || date || 'mau.csv' AS file, * FROM ${game_mau}
    UNION ALL BY NAME SELECT 'cover/' || date || 'cover.csv' AS file, * FROM ${game_coverage}
    UNION ALL BY NAME SELECT 'gamedemand' || date || '.csv' AS file, * FROM ${game_demand}
    UNION ALL BY NAME
    SELECT 'demand_category/' || date || 'demandcategory.csv' AS file, * FROM ${category_demand}
)
SELECT 'index/' || date || 'index.csv' AS file, min(seq) - 1 AS row_no, date, type, type_code,
    pkgName, appHash
FROM ${game_rows}
WHERE pkgName IS NOT NULL
GROUP BY date, type, type_code, pkgName, appHash
UNION ALL BY NAME
SELECT *, row_number() OVER (PARTITION BY file ORDER BY type_code, pkgName) - 1 AS row_no
FROM sorted
