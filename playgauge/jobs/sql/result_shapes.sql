WITH app_usage AS ${loaded_usage},
written AS (
    SELECT 'perf' AS result, date FROM ${game_performance}
    UNION ALL SELECT 'mau', date FROM ${game_mau}
    UNION ALL SELECT 'cover', date FROM ${game_coverage}
    UNION ALL SELECT 'gamedemand', date FROM ${game_demand}
    UNION ALL SELECT 'demand_category', date FROM ${category_demand}
    UNION ALL SELECT 'index', date FROM ${game_catalog}
),
results (result, column_count) AS (
    VALUES ('perf', 8), ('mau', 6), ('cover', 6), ('gamedemand', 14), ('demand_category', 16),
        ('index', 5)
)
SELECT result, date, count(written.result) AS row_count, column_count::BIGINT AS column_count
FROM (SELECT *, unnest((SELECT list(date) FROM ${accepted_months})) AS date FROM results)
LEFT JOIN written USING (result, date)
GROUP BY result, date, column_count
