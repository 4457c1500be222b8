WITH runs AS (
    SELECT tdid, pkgName, min(month) AS first, max(month) AS last
    FROM (
        SELECT *, month - row_number() OVER (PARTITION BY tdid, pkgName ORDER BY month) AS run
        FROM ${holdings}
    )
    GROUP BY tdid, pkgName, run
),
ages AS (
    SELECT pkgName, seen.month - first AS month_num, count(*) AS at_risk_num,
        count(*) FILTER (seen.month > last) AS removed_num
    FROM runs
    JOIN ${presence} earlier ON earlier.tdid = runs.tdid AND earlier.month = first - 1
    JOIN ${presence} seen ON seen.tdid = runs.tdid AND seen.month BETWEEN first + 1 AND last + 1
    GROUP BY ALL
)
SELECT *,
    product(1 - removed_num / at_risk_num) OVER (PARTITION BY pkgName ORDER BY month_num)
        AS survival
FROM ages
