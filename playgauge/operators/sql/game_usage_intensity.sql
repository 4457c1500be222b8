WITH players AS (
    SELECT date, pkgName, tdid,
        max(try_cast(frequecncy AS BIGINT)) FILTER (regexp_full_match(frequecncy, '[0-9]{1,9}'))
            AS uses
    FROM ${game_rows}
    WHERE is_active AND tdid IS NOT NULL AND pkgName IS NOT NULL
    GROUP BY ALL
)
SELECT date, pkgName, count(*) AS active_num, count(uses) AS counted_num,
    sum(uses)::BIGINT AS use_total, avg(uses) AS use_mean, median(uses) AS use_median
FROM players
GROUP BY ALL
