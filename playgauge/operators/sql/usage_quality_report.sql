WITH conflicts AS (
    SELECT date FROM app_usage
    WHERE tdid IS NOT NULL AND pkgName IS NOT NULL
    GROUP BY date, tdid, pkgName
    HAVING count(DISTINCT is_active) = 2
),
largest AS (
    SELECT date, tdid AS top_tdid, count(*) AS top_rows FROM app_usage
    WHERE tdid IS NOT NULL
    GROUP BY date, tdid
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, tdid) = 1
),
totals AS (
    SELECT date, count(*) AS row_num, count(*) FILTER (contains(type_code, 'T2')) AS game_rows,
        count(*) - count(tdid) AS null_tdid, count(*) - count(pkgName) AS null_pkg,
        count(*) - count(is_active) AS null_active, count(*) - count(type_code) AS null_code,
        count(*) - count(appHash) AS null_hash,
        count(*) - count(DISTINCT (tdid, pkgName, is_active, type, type_code, frequecncy, appHash))
            AS repeated_rows
    FROM app_usage
    GROUP BY date
)
SELECT totals.*,
    (SELECT count(*) FROM conflicts WHERE conflicts.date = totals.date) AS flag_conflicts,
    top_tdid, coalesce(top_rows, 0) AS top_tdid_rows
FROM totals LEFT JOIN largest USING (date)
