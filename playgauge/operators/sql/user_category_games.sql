SELECT tdid, type_code, count(DISTINCT appHash) AS game_num_pertype, date
FROM ${first_game_rows}
GROUP BY ALL
