SELECT tdid, app_num, app_type_num, game_type_num, game_num,
    game_num / nullif(app_num, 0) AS ratio_game,
    game_type_num / nullif(app_type_num, 0) AS ratio_game_type, date
FROM ${user_app_profile} JOIN ${user_game_profile} USING (date, tdid)
