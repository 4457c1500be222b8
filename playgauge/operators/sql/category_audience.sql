SELECT DISTINCT type_code, tdid, date FROM ${game_rows}
