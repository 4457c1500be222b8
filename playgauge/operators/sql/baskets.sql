SELECT tdid, pkgName, count(*) OVER (PARTITION BY pkgName) AS users
FROM (SELECT DISTINCT tdid, pkgName FROM ${holdings})
