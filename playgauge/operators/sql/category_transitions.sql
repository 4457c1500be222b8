WITH favourites AS (
    SELECT date, tdid, type_code FROM ${game_rows}
    WHERE is_active AND pkgName IS NOT NULL
    GROUP BY date, tdid, type_code
    QUALIFY row_number() OVER (
        PARTITION BY date, tdid ORDER BY count(DISTINCT pkgName) DESC, type_code
    ) = 1
),
users AS (
    SELECT date, month, tdid, coalesce(type_code, 'none') AS code
    FROM ${presence} LEFT JOIN favourites USING (date, tdid)
)
SELECT b.date, a.code AS from_code, b.code AS to_code, count(*) AS user_num,
    count(*) / sum(count(*)) OVER (PARTITION BY b.date, a.code) AS from_share
FROM users a JOIN users b ON a.tdid = b.tdid AND a.month + 1 = b.month
GROUP BY b.date, a.code, b.code
