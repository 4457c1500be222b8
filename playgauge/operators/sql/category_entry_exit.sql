WITH present AS (
    SELECT month, type_code, pkgName, cover_num,
        month = min(month) OVER (PARTITION BY type_code, pkgName) AS is_new
    FROM ${listing_sizes}
),
earlier AS (SELECT month + 1 AS month, type_code, pkgName, true AS was_there FROM present)
SELECT date, type_code, count(cover_num) AS present_num, count(*) FILTER (is_new) AS entered_num,
    count(*) FILTER (NOT is_new AND was_there IS NULL) AS returned_num,
    count(*) FILTER (cover_num IS NULL) AS exited_num,
    coalesce(sum(cover_num) FILTER (is_new), 0) / sum(cover_num) AS entrant_share
FROM present FULL JOIN earlier USING (month, type_code, pkgName) JOIN ${months} USING (month)
WHERE month > 1
GROUP BY ALL
