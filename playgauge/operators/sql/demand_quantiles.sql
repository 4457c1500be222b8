SELECT date, type_code, feature, count(*) AS value_num,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95
FROM ${category_audience} JOIN ${feature_values} USING (date, tdid)
WHERE value IS NOT NULL
GROUP BY ALL
