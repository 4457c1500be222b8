-- The non-empty lines with their unquoted fields, which are null if the quoting is broken.
SELECT path, line_no, line, row_number() OVER (PARTITION BY path ORDER BY line_no) = 1 AS is_first,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
        FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
    ] END AS fields
FROM shard_lines
WHERE line <> ''
