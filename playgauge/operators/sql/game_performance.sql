SELECT type_code, pkgName, active_num, cover_num, user_num, mau, coverage, date
FROM ${game_mau} FULL JOIN ${game_coverage} USING (date, type_code, pkgName, user_num)
