WITH panel AS (
    SELECT m.date, count(DISTINCT tdid) AS user_num
    FROM ${months} m JOIN ${presence} p ON p.month BETWEEN m.month - 2 AND m.month
    GROUP BY m.date
),
games AS (
    SELECT m.date, pkgName, count(DISTINCT tdid) AS cover_num,
        count(DISTINCT tdid) FILTER (active) AS active_num
    FROM ${months} m JOIN ${holdings} h ON h.month BETWEEN m.month - 2 AND m.month
    GROUP BY m.date, pkgName
)
SELECT *, cover_num / user_num AS coverage, active_num / user_num AS active_rate
FROM games JOIN panel USING (date)
