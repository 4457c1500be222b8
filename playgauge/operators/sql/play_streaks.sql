WITH played AS (
    SELECT *, month - row_number() OVER (PARTITION BY tdid, pkgName ORDER BY month) AS run
    FROM ${holdings}
    WHERE active
),
streaks AS (
    SELECT pkgName, count(*) AS month_num, bool_or(month = last_month) AS is_open,
        cume_dist() OVER (PARTITION BY pkgName ORDER BY count(*) DESC) AS at_least_share
    FROM played
    GROUP BY tdid, pkgName, run
)
SELECT pkgName, month_num, count(*) AS streak_num, count(*) FILTER (is_open) AS open_num,
    at_least_share
FROM streaks
GROUP BY ALL
