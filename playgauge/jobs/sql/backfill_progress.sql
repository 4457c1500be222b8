WITH app_usage AS ${loaded_usage},
listed AS (
    SELECT date, count(*) AS shard_num,
        CASE WHEN row_number() OVER (ORDER BY date) <= count(*) OVER () // 2 THEN 1 ELSE 2 END
            AS run_no
    FROM shard_manifest
    GROUP BY date
),
done AS (
    SELECT date, count(seq) AS input_rows, count(DISTINCT tdid) AS user_num,
        count(DISTINCT (type_code, pkgName))
            FILTER (contains(type_code, 'T2') AND pkgName IS NOT NULL) AS result_rows
    FROM ${accepted_months} LEFT JOIN app_usage USING (date)
    GROUP BY date
)
SELECT date, CASE WHEN input_rows IS NULL THEN 'refused' ELSE 'done' END AS status,
    run_no::BIGINT AS run_no, shard_num, input_rows, user_num, result_rows
FROM listed LEFT JOIN done USING (date)
