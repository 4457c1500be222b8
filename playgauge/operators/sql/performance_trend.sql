WITH rates AS (
    SELECT month, type_code, pkgName,
        active_num / user_num AS mau, cover_num / user_num AS coverage,
        rank() OVER (PARTITION BY month, type_code ORDER BY active_num DESC) AS mau_rank
    FROM ${listing_sizes} JOIN ${panel_size} USING (date)
),
earlier AS (SELECT * REPLACE (month + 1 AS month) FROM rates)
SELECT date, type_code, pkgName, coalesce(r.mau, 0) AS mau, coalesce(r.coverage, 0) AS coverage,
    coalesce(r.mau, 0) - coalesce(e.mau, 0) AS mau_change,
    coalesce(r.coverage, 0) - coalesce(e.coverage, 0) AS coverage_change,
    r.mau_rank, e.mau_rank AS previous_rank
FROM rates r FULL JOIN earlier e USING (month, type_code, pkgName) JOIN ${months} USING (month)
WHERE month > 1
