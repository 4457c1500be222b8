SELECT DISTINCT pkgName, tdid, type_code, is_active, date FROM ${game_rows}
