SELECT path, row_number() OVER (PARTITION BY path ORDER BY line_no) AS row_no,
    * EXCLUDE (path, has_header, line_no)
FROM ${shard_records}
WHERE has_header
