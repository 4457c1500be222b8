WITH games AS (
    SELECT date, type_code, active_num,
        active_num / sum(active_num) OVER (PARTITION BY date, type_code) AS share,
        row_number() OVER (PARTITION BY date, type_code ORDER BY active_num DESC) AS place
    FROM ${listing_sizes}
    WHERE active_num > 0
),
gaps AS (
    SELECT date, type_code, sum(abs(a.active_num - b.active_num)) AS gap
    FROM games a JOIN games b USING (date, type_code)
    GROUP BY ALL
)
SELECT date, type_code, count(*) AS active_games, sum(share * share) AS hhi,
    sum(share) FILTER (place <= 4) AS top4_share, gap / (2 * count(*) * sum(active_num)) AS gini
FROM games JOIN gaps USING (date, type_code)
GROUP BY date, type_code, gap
