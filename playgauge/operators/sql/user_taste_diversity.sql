SELECT date, tdid, game_num,
    sum(type_ratio * ln(1 / type_ratio)) AS entropy,
    sum(type_ratio * type_ratio) AS concentration,
    first(type_code ORDER BY game_num_pertype DESC, type_code) AS main_code,
    max(type_ratio) AS main_share
FROM ${user_category_share}
WHERE game_num_pertype > 0
GROUP BY ALL
