SELECT count(DISTINCT tdid) AS user_num, date FROM app_usage GROUP BY date
