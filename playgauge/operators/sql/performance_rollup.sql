WITH games AS (SELECT * FROM ${game_rows} WHERE pkgName IS NOT NULL),
grains AS (
    SELECT 'game' AS grain, NULL AS type_code, pkgName, tdid, is_active, date FROM games
    UNION ALL SELECT 'category', type_code, NULL, tdid, is_active, date FROM games
    UNION ALL SELECT 'all', NULL, NULL, tdid, is_active, date FROM games
),
counts AS (
    SELECT grain, type_code, pkgName, date, count(DISTINCT tdid) AS cover_num,
        CASE WHEN bool_or(is_active) THEN count(DISTINCT tdid) FILTER (is_active) END AS active_num
    FROM grains
    GROUP BY ALL
)
SELECT grain, type_code, pkgName, active_num, cover_num, user_num,
    active_num / nullif(user_num, 0) AS mau, cover_num / nullif(user_num, 0) AS coverage, date
FROM counts JOIN ${panel_size} USING (date)
