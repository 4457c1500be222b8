SELECT pkgName, tdid, date FROM ${game_rows} GROUP BY pkgName, tdid, type_code, date
