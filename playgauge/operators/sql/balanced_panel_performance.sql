WITH members AS (
    SELECT tdid FROM app_usage
    GROUP BY tdid
    HAVING count(DISTINCT date) = (SELECT count(DISTINCT date) FROM app_usage)
),
balanced AS (SELECT * FROM app_usage JOIN members USING (tdid))
SELECT * FROM (WITH app_usage AS (SELECT * FROM balanced) SELECT * FROM ${game_performance})
