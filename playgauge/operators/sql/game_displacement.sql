WITH held AS ${holdings},
present AS ${presence},
installs AS (
    SELECT tdid, month, pkgName
    FROM held
    SEMI JOIN (SELECT tdid, month + 1 AS month FROM present) USING (tdid, month)
    ANTI JOIN (SELECT tdid, pkgName, month + 1 AS month FROM held) USING (tdid, pkgName, month)
),
played AS (SELECT tdid, month, pkgName AS old_game, 1 AS kept FROM held WHERE active),
cases AS (
    SELECT tdid, month, old_game, coalesce(kept, 0) AS kept
    FROM (SELECT tdid, month + 1 AS month, old_game FROM played)
    SEMI JOIN present USING (tdid, month)
    LEFT JOIN played USING (tdid, month, old_game)
),
controls AS (
    SELECT month, old_game, avg(kept) AS expected
    FROM cases ANTI JOIN installs USING (tdid, month)
    GROUP BY month, old_game
)
SELECT pkgName, count(*) AS case_num, count(DISTINCT tdid) AS user_num, avg(kept) AS kept_share,
    avg(expected) AS expected_share, kept_share / nullif(expected_share, 0) AS kept_ratio
FROM cases JOIN controls USING (month, old_game) JOIN installs USING (tdid, month)
GROUP BY pkgName
