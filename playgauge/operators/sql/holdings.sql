SELECT date, month, last_month, tdid, pkgName, bool_or(is_active IS TRUE) AS active
FROM ${game_rows} JOIN ${months} USING (date)
WHERE tdid IS NOT NULL AND pkgName IS NOT NULL
GROUP BY ALL
