WITH played AS (
    SELECT date, type_code, pkgName, count(*) OVER (PARTITION BY date, type_code, tdid) AS games
    FROM ${game_activity}
    WHERE is_active AND tdid IS NOT NULL AND pkgName IS NOT NULL
)
SELECT date, type_code, pkgName, count(*) AS active_num,
    count(*) FILTER (games = 1) AS exclusive_num,
    avg(games - 1) AS rivals_mean, avg(1 / games) AS play_share
FROM played
GROUP BY ALL
