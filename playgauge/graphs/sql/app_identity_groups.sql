WITH RECURSIVE
builds AS (SELECT DISTINCT pkgName, appHash FROM app_usage WHERE pkgName IS NOT NULL),
reachable AS (
    SELECT pkgName, pkgName AS other FROM builds
    UNION
    SELECT reachable.pkgName, b.pkgName
    FROM reachable JOIN builds a ON a.pkgName = other JOIN builds b ON b.appHash = a.appHash
),
members AS (SELECT pkgName, min(other) AS group_id FROM reachable GROUP BY pkgName),
sizes AS (
    SELECT group_id, count(DISTINCT pkgName) AS package_num, count(DISTINCT appHash) AS hash_num,
        count(DISTINCT tdid) AS user_num
    FROM members JOIN app_usage USING (pkgName)
    GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
