WITH held AS (SELECT month, tdid, pkgName FROM ${holdings}),
earlier AS (SELECT month + 1 AS month, tdid, pkgName FROM held)
SELECT dropped.pkgName AS from_pkg, added.pkgName AS to_pkg, count(*) AS switch_num,
    count(DISTINCT tdid) AS user_num,
    count(*) / sum(count(*)) OVER (PARTITION BY dropped.pkgName) AS from_share
FROM (FROM earlier EXCEPT FROM held) dropped
JOIN (FROM held EXCEPT FROM earlier) added USING (month, tdid)
GROUP BY dropped.pkgName, added.pkgName
