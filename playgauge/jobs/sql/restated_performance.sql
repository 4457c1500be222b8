WITH records AS (FROM app_usage UNION ALL BY NAME FROM late_usage)
SELECT *, date IN (SELECT date FROM late_usage) AS restated
FROM (WITH app_usage AS (FROM records) SELECT * FROM ${game_performance})
