SELECT date, path, count(*) AS row_num, count(*) FILTER (contains(type_code, 'T2')) AS game_rows,
    count(*) FILTER (is_active) AS active_rows, count(DISTINCT tdid) AS user_num,
    count(DISTINCT pkgName) AS package_num
FROM shard_manifest JOIN ${shard_records} USING (path, has_header)
GROUP BY ALL
