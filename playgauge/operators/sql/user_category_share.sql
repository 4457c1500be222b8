SELECT tdid, game_type_num, game_num, type_code, game_num_pertype,
    game_num_pertype / nullif(game_num, 0) AS type_ratio, date
FROM ${user_game_profile} JOIN ${user_category_games} USING (date, tdid)
