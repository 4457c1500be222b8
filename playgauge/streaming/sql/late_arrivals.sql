SELECT received_at::DATE AS received_day, date, count(DISTINCT seq) AS record_num,
    count(DISTINCT seq) FILTER (contains(type_code, 'T2')) AS game_records,
    count(DISTINCT tdid) AS user_num
FROM late_usage
GROUP BY ALL
