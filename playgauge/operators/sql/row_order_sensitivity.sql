WITH reversed AS (SELECT * REPLACE (-seq AS seq) FROM app_usage),
by_first AS (
    SELECT date, tdid, app_type_num,
        coalesce(game_num, 0) AS game_num, coalesce(game_type_num, 0) AS game_type_num
    FROM ${user_app_profile} LEFT JOIN ${user_game_profile} USING (date, tdid)
),
by_last AS (
    WITH app_usage AS (SELECT * FROM reversed)
    SELECT date, tdid, app_type_num,
        coalesce(game_num, 0) AS game_num, coalesce(game_type_num, 0) AS game_type_num
    FROM ${user_app_profile} LEFT JOIN ${user_game_profile} USING (date, tdid)
)
SELECT date, count(*) AS user_num,
    count(*) FILTER (f.game_type_num > 0) AS gamers_first,
    count(*) FILTER (l.game_type_num > 0) AS gamers_last,
    count(*) FILTER (f.app_type_num <> l.app_type_num) AS app_type_changed,
    count(*) FILTER (f.game_num <> l.game_num) AS game_changed,
    count(*) FILTER (f.game_type_num <> l.game_type_num) AS game_type_changed,
    count(*) FILTER (
        f.app_type_num <> l.app_type_num OR f.game_num <> l.game_num
        OR f.game_type_num <> l.game_type_num
    ) AS any_changed
FROM by_first f JOIN by_last l USING (date, tdid)
GROUP BY date
