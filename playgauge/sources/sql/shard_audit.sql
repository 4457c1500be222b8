WITH files AS (
    SELECT path, count(*) AS line_num, any_value(fields) FILTER (is_first) AS names,
        names = ['tdid', 'pkgName', 'is_active', 'type', 'type_code', 'frequecncy', 'appHash']
            AS standard
    FROM ${line_fields}
    GROUP BY path
)
SELECT path, date, has_header, position,
    CASE
        WHEN date IS NULL THEN 'unlisted'
        WHEN line_num IS NULL THEN 'absent'
        WHEN names IS NULL THEN 'unreadable'
        WHEN NOT has_header AND len(names) <> 7 THEN 'wrong_width'
        WHEN NOT has_header AND standard THEN 'header_as_data'
        WHEN has_header AND NOT standard THEN 'header_drift'
        ELSE 'ok'
    END AS status,
    coalesce(line_num, 0) AS line_num, len(names) AS field_num,
    count(date) OVER (PARTITION BY path) AS times_listed
FROM shard_manifest
FULL JOIN (SELECT DISTINCT path FROM shard_lines) USING (path)
LEFT JOIN files USING (path)
