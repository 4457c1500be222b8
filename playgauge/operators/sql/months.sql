SELECT date, row_number() OVER (ORDER BY date) AS month, count(*) OVER () AS last_month
FROM (SELECT DISTINCT date FROM app_usage)
