-- Each listed shard, once per kind of list, with its field names if it is acceptable.
SELECT path, has_header,
    CASE
        WHEN has_header THEN fields
        WHEN len(fields) = 7
            THEN ['tdid', 'pkgName', 'is_active', 'type', 'type_code', 'frequecncy', 'appHash']
    END AS names
FROM (SELECT DISTINCT path, has_header FROM shard_manifest)
LEFT JOIN (SELECT * FROM ${line_fields} WHERE is_first) USING (path)
