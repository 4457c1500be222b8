WITH held AS (SELECT *, count(DISTINCT tdid) OVER () AS basket_num FROM ${baskets}),
singles AS (
    SELECT tdid, basket_num, [pkgName] AS games, users / basket_num AS chance FROM held
    WHERE users >= 3 AND users * 200 >= basket_num
),
twos AS (
    SELECT tdid, basket_num, a.games || b.games AS games, a.chance * b.chance AS chance
    FROM singles a JOIN singles b USING (tdid, basket_num)
    WHERE a.games[-1] < b.games[1]
    QUALIFY count(*) OVER (PARTITION BY a.games, b.games) * 200 >= greatest(600, basket_num)
),
threes AS (
    SELECT tdid, basket_num, a.games || b.games AS games, a.chance * b.chance AS chance
    FROM twos a JOIN singles b USING (tdid, basket_num)
    WHERE a.games[-1] < b.games[1]
    QUALIFY count(*) OVER (PARTITION BY a.games, b.games) * 200 >= greatest(600, basket_num)
),
fours AS (
    SELECT tdid, basket_num, a.games || b.games AS games, a.chance * b.chance AS chance
    FROM threes a JOIN singles b USING (tdid, basket_num)
    WHERE a.games[-1] < b.games[1]
    QUALIFY count(*) OVER (PARTITION BY a.games, b.games) * 200 >= greatest(600, basket_num)
)
SELECT games, len(games) AS game_num, count(*) AS user_num, count(*) / basket_num AS support,
    count(*) / basket_num / min(chance) AS lift
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY games, basket_num
