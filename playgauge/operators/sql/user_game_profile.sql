SELECT tdid, count(DISTINCT type_code) AS game_type_num, count(DISTINCT appHash) AS game_num, date
FROM ${first_game_rows}
GROUP BY ALL
