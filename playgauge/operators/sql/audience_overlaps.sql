SELECT a.pkgName AS pkg_a, b.pkgName AS pkg_b, count(*) AS both_num,
    a.users AS a_num, b.users AS b_num, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM ${baskets} a JOIN ${baskets} b USING (tdid)
WHERE a.pkgName <> b.pkgName
GROUP BY a.pkgName, b.pkgName, a.users, b.users
HAVING count(*) >= 2
