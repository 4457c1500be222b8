WITH app_usage AS ${loaded_usage},
actions AS (
    SELECT date,
        CASE
            WHEN bool_or(names IS NULL) AND bool_and(names IS NOT NULL) FILTER (has_header)
                THEN 'withdrawn'
            WHEN bool_or(names IS NULL) THEN 'refused'
            WHEN NOT bool_or(has_header) THEN 'added'
            WHEN NOT bool_and(has_header) THEN 'reloaded'
            ELSE 'unchanged'
        END AS action
    FROM shard_manifest JOIN ${shard_layouts} USING (path, has_header)
    GROUP BY date
),
stored AS (
    SELECT date, count(*) AS records,
        count(DISTINCT (tdid, pkgName)) FILTER (tdid IS NOT NULL AND pkgName IS NOT NULL) AS apps
    FROM app_usage
    GROUP BY date
),
rates AS (
    SELECT date, count(*) AS listings, sum(cover_num) AS cover, sum(active_num) AS active
    FROM ${game_performance}
    GROUP BY date
),
history AS ${catalog_history}
SELECT date, action, coalesce(records, 0) AS input_rows, coalesce(apps, 0) AS user_app_rows,
    coalesce(listings, 0) AS perf_rows, coalesce(cover, 0)::BIGINT AS cover_sum,
    coalesce(active, 0)::BIGINT AS active_sum,
    (SELECT count(*) FROM history WHERE first_date = actions.date) AS history_starts,
    (SELECT count(*) FROM history WHERE last_date = actions.date) AS history_ends
FROM actions LEFT JOIN stored USING (date) LEFT JOIN rates USING (date)
