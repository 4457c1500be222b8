WITH records AS (
    SELECT *, false AS is_late FROM app_usage
    UNION ALL BY NAME SELECT *, true AS is_late FROM late_usage
)
SELECT date, tdid, pkgName, first(type_code ORDER BY is_late, seq) AS type_code,
    first(appHash ORDER BY is_late, seq) AS appHash, bool_or(records.is_active) AS is_active,
    CASE
        WHEN bool_and(is_late) THEN 'inserted'
        WHEN bool_or(records.is_active)
            IS DISTINCT FROM bool_or(records.is_active) FILTER (NOT is_late) THEN 'updated'
        ELSE 'unchanged'
    END AS merge_state
FROM records
WHERE tdid IS NOT NULL AND pkgName IS NOT NULL
GROUP BY date, tdid, pkgName
