WITH held AS (SELECT month, tdid, pkgName, true AS has FROM ${holdings}),
present AS (SELECT month, tdid, true AS is_there FROM ${presence})
SELECT date, pkgName, count(*) FILTER (has AND had) AS kept_num,
    count(*) FILTER (has AND had IS NULL AND was_there) AS installed_num,
    count(*) FILTER (has AND was_there IS NULL) AS joined_num,
    count(*) FILTER (had AND has IS NULL AND is_there) AS removed_num,
    count(*) FILTER (had AND is_there IS NULL) AS left_num
FROM held
FULL JOIN (SELECT month + 1 AS month, tdid, pkgName, true AS had FROM held)
    USING (month, tdid, pkgName)
LEFT JOIN present USING (month, tdid)
LEFT JOIN (SELECT month + 1 AS month, tdid, true AS was_there FROM present) USING (month, tdid)
JOIN ${months} USING (month)
WHERE month > 1
GROUP BY ALL
