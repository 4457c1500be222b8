WITH members AS (
    SELECT date, tdid, type_code, bool_or(is_active IS TRUE) AS played
    FROM ${game_rows}
    GROUP BY ALL
)
SELECT date, type_code, played, count(*) AS audience_num,
    avg(app_num) AS app_m, var_samp(app_num) AS app_v,
    avg(app_type_num) AS apptype_m, var_samp(app_type_num) AS apptype_v,
    avg(game_type_num) AS gtype_m, var_samp(game_type_num) AS gtype_v,
    avg(game_num) AS game_m, var_samp(game_num) AS game_v,
    avg(ratio_game) AS rgame_m, var_samp(ratio_game) AS rgame_v,
    avg(ratio_game_type) AS rgtype_m, var_samp(ratio_game_type) AS rgtype_v
FROM members JOIN ${user_demand_features} USING (date, tdid)
GROUP BY ALL
