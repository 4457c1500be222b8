WITH held AS (
    SELECT date, tdid, pkgName, count(*) OVER (PARTITION BY date, pkgName) AS users FROM ${holdings}
),
pairs AS (
    SELECT date, a.pkgName AS pkg_a, b.pkgName AS pkg_b, count(*) AS both_num,
        a.users AS a_num, b.users AS b_num
    FROM held a JOIN held b USING (date, tdid)
    WHERE a.pkgName < b.pkgName
    GROUP BY ALL
)
SELECT pairs.*, both_num / (a_num + b_num - both_num) AS jaccard,
    both_num * user_num / (a_num * b_num) AS lift
FROM pairs JOIN ${panel_size} USING (date)
WHERE both_num >= 2
