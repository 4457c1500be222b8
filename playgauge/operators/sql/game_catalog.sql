SELECT DISTINCT type, type_code, pkgName, appHash, date FROM ${game_rows} WHERE pkgName IS NOT NULL
