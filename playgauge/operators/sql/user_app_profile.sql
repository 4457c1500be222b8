SELECT tdid, count(DISTINCT appHash) AS app_num, count(DISTINCT type_code) AS app_type_num, date
FROM ${dedup_keep_first}
WHERE tdid IS NOT NULL
GROUP BY ALL
