SELECT date, type_code, pkgName,
    coalesce(old.active_num, 0) AS active_before, coalesce(new.active_num, 0) AS active_after,
    coalesce(old.cover_num, 0) AS cover_before, new.cover_num AS cover_after,
    coalesce(new.mau, 0) - coalesce(old.mau, 0) AS mau_change,
    new.coverage - coalesce(old.coverage, 0) AS coverage_change
FROM ${restated_performance} new LEFT JOIN ${game_performance} old USING (date, type_code, pkgName)
WHERE active_after <> active_before OR cover_after <> cover_before
