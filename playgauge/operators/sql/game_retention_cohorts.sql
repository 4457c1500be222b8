WITH held AS (SELECT * FROM ${holdings}),
members AS (
    SELECT tdid, pkgName, min(date) AS cohort_date, min(month) AS cohort FROM held GROUP BY ALL
)
SELECT c.pkgName, cohort_date, m.month - cohort AS age, count(*) AS cohort_num,
    count(p.tdid) AS present_num, count(h.tdid) AS cover_num,
    count(*) FILTER (active) AS active_num,
    count(*) FILTER (active) / nullif(count(p.tdid), 0) AS retention
FROM members c
JOIN ${months} m ON m.month >= cohort
LEFT JOIN ${presence} p ON p.tdid = c.tdid AND p.month = m.month
LEFT JOIN held h ON h.tdid = c.tdid AND h.pkgName = c.pkgName AND h.month = m.month
GROUP BY ALL
