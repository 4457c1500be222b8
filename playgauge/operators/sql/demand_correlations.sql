WITH features AS (SELECT * FROM ${feature_values}),
pairs AS (
    SELECT date, a.feature AS feature_a, b.feature AS feature_b,
        a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM features a JOIN features b USING (date, tdid)
    WHERE a.feature < b.feature
)
SELECT date, feature_a, feature_b, count(x) AS pair_num,
    CASE
        WHEN count(DISTINCT x) < 2 OR count(DISTINCT y) < 2 THEN NULL
        WHEN abs(corr(x, y)) <= 1e-9 THEN 0
        ELSE corr(x, y)
    END AS correlation
FROM pairs
GROUP BY ALL
