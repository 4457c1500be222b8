WITH listed AS (
    SELECT pkgName, type_code, date, month, last_month, min(type) AS label,
        month - row_number() OVER (PARTITION BY pkgName, type_code ORDER BY month) AS run
    FROM ${game_rows} JOIN ${months} USING (date)
    WHERE pkgName IS NOT NULL
    GROUP BY pkgName, type_code, date, month, last_month
)
SELECT pkgName, type_code, min(date) AS first_date, max(date) AS last_date, count(*) AS month_num,
    bool_or(month = last_month) AS is_current, first(label ORDER BY month DESC) AS type
FROM listed
GROUP BY pkgName, type_code, run
