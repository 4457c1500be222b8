WITH widths AS (
    SELECT path, line_no, line, len(fields) AS field_num,
        first_value(len(fields)) OVER (PARTITION BY path ORDER BY line_no) AS expected_num
    FROM ${line_fields}
)
SELECT path, line_no, line,
    CASE
        WHEN field_num IS NULL THEN 'invalid'
        WHEN field_num > expected_num THEN 'too_long'
        ELSE 'too_short'
    END AS reason,
    field_num, expected_num
FROM widths
WHERE field_num IS NULL OR field_num <> expected_num
