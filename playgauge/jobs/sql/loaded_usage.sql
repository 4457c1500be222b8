SELECT tdid, pkgName, is_active, type, type_code, frequecncy, appHash, date,
    row_number() OVER (PARTITION BY date ORDER BY has_header DESC, position, line_no) AS seq, path
FROM shard_manifest
JOIN ${accepted_months} USING (date)
JOIN ${shard_records} USING (path, has_header)
