WITH players AS (
    SELECT date, type_code, count(DISTINCT tdid) AS players FROM ${game_rows}
    WHERE is_active AND pkgName IS NOT NULL
    GROUP BY ALL
)
SELECT date, type_code,
    row_number() OVER (
        PARTITION BY date, type_code ORDER BY active_num DESC, cover_num DESC, pkgName
    ) AS place,
    pkgName, active_num, cover_num, active_num / cover_num AS stickiness,
    active_num / players AS category_share
FROM ${listing_sizes} JOIN players USING (date, type_code)
WHERE active_num > 0
QUALIFY place <= 10
