WITH present AS (
    SELECT month, tdid, month = min(month) OVER (PARTITION BY tdid) AS is_new FROM ${presence}
),
earlier AS (SELECT month + 1 AS month, tdid, true AS was_there FROM present),
users AS (SELECT * FROM present FULL JOIN earlier USING (month, tdid))
SELECT date, count(is_new) AS user_num, count(*) FILTER (is_new) AS new_num,
    count(is_new) FILTER (was_there) AS retained_num,
    count(*) FILTER (NOT is_new AND was_there IS NULL) AS returned_num,
    count(*) FILTER (is_new IS NULL AND was_there) AS lost_num
FROM ${months} LEFT JOIN users USING (month)
GROUP BY date
