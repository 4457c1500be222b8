SELECT pkgName,
    avg(app_num) AS g_app_m, var_samp(app_num) AS g_app_v,
    avg(app_type_num) AS g_apptype_m, var_samp(app_type_num) AS g_apptype_v,
    avg(game_type_num) AS g_gtype_m, var_samp(game_type_num) AS g_gtype_v,
    avg(game_num) AS g_game_m, var_samp(game_num) AS g_game_v,
    avg(ratio_game) AS g_rgame_m, var_samp(ratio_game) AS g_rgame_v,
    avg(ratio_game_type) AS g_rgtype_m, var_samp(ratio_game_type) AS g_rgtype_v,
    date
FROM ${game_audience} JOIN ${user_demand_features} USING (date, tdid)
WHERE pkgName IS NOT NULL
GROUP BY ALL
