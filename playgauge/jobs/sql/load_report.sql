WITH dropped AS (
    SELECT path, count(*) AS dropped FROM ${malformed_lines}
    WHERE reason <> 'too_short'
    GROUP BY path
),
listed AS (
    SELECT date, count(*) AS shard_num, coalesce(sum(dropped), 0)::BIGINT AS dropped,
        string_agg(path || ': ' || status, '; ' ORDER BY has_header DESC, position)
            FILTER (status IN ('absent', 'unreadable', 'wrong_width')) AS problem
    FROM ${shard_audit} LEFT JOIN dropped USING (path)
    WHERE date IS NOT NULL
    GROUP BY date
),
loaded AS (SELECT date, count(*) AS records FROM ${loaded_usage} GROUP BY date)
SELECT date, CASE WHEN problem IS NULL THEN 'loaded' ELSE 'refused' END AS status, shard_num,
    CASE WHEN problem IS NULL THEN coalesce(records, 0) END AS record_num,
    CASE WHEN problem IS NULL THEN dropped END AS dropped_num, problem
FROM listed LEFT JOIN loaded USING (date)
