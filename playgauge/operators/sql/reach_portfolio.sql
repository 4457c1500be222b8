WITH RECURSIVE players AS (
    SELECT date, tdid, list(pkgName) AS games FROM ${holdings} WHERE active GROUP BY ALL
),
picks AS (
    SELECT DISTINCT date, 0::BIGINT AS pick_no, []::VARCHAR[] AS chosen, 0::BIGINT AS added_num
    FROM players
    UNION ALL
    SELECT date, pick_no + 1, list_append(chosen, game), count(*)
    FROM (
        SELECT date, pick_no, chosen, unnest(games) AS game
        FROM picks JOIN players USING (date)
        WHERE pick_no < 10 AND NOT list_has_any(games, chosen)
    )
    GROUP BY date, pick_no, chosen, game
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, game) = 1
)
SELECT date, pick_no, chosen[-1] AS pkgName, added_num,
    (sum(added_num) OVER so_far)::BIGINT AS reached_num,
    sum(added_num) OVER so_far / user_num AS reach
FROM picks JOIN ${panel_size} USING (date)
WHERE pick_no > 0
WINDOW so_far AS (PARTITION BY date ORDER BY pick_no)
