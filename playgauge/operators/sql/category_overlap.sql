WITH members AS (
    SELECT date, tdid, type_code, bool_or(is_active IS TRUE) AS played,
        count(*) OVER (PARTITION BY date, type_code) AS users
    FROM ${game_rows}
    WHERE tdid IS NOT NULL
    GROUP BY date, tdid, type_code
)
SELECT date, a.type_code AS code_a, b.type_code AS code_b, count(*) AS both_num,
    count(*) FILTER (a.played AND b.played) AS both_active_num,
    a.users AS a_num, count(*) / a.users AS a_share
FROM members a JOIN members b USING (date, tdid)
WHERE a.type_code <> b.type_code
GROUP BY date, a.type_code, b.type_code, a.users
