SELECT date, tdid,
    unnest([
        'app_num', 'app_type_num', 'game_type_num', 'game_num', 'ratio_game', 'ratio_game_type'
    ]) AS feature,
    unnest([app_num, app_type_num, game_type_num, game_num, ratio_game, ratio_game_type]) AS value
FROM ${user_demand_features}
