WITH lines AS (
    SELECT path, has_header, line_no, names, [
        CASE WHEN field NOT IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan') THEN field END
        FOR field IN fields
    ] AS cells
    FROM ${line_fields} JOIN ${shard_layouts} USING (path)
    WHERE len(fields) <= len(names) AND NOT (has_header AND is_first)
),
flagged AS (SELECT *, cells[list_position(names, 'is_active')] AS flag FROM lines)
SELECT path, has_header, line_no,
    cells[list_position(names, 'tdid')] AS tdid,
    cells[list_position(names, 'pkgName')] AS pkgName,
    CASE
        WHEN lower(flag) IN ('true', 'false') THEN lower(flag) = 'true'
        WHEN regexp_full_match(flag, '[0-9.eE+-]+') AND try_cast(flag AS DOUBLE) IN (0, 1)
            THEN try_cast(flag AS DOUBLE) = 1
    END AS is_active,
    cells[list_position(names, 'type')] AS type,
    cells[list_position(names, 'type_code')] AS type_code,
    cells[list_position(names, 'frequecncy')] AS frequecncy,
    cells[list_position(names, 'appHash')] AS appHash
FROM flagged
