WITH rates AS (
    SELECT date, pkgName, count(*) FILTER (active) / user_num AS mau
    FROM ${holdings} JOIN ${panel_size} USING (date)
    GROUP BY date, pkgName, user_num
),
games AS (
    SELECT pkgName, min(date) AS first_date, max(date) AS last_date, count(*) AS month_num,
        max(mau) AS peak_mau, first(date ORDER BY mau DESC, date) FILTER (mau > 0) AS peak_date
    FROM rates
    GROUP BY pkgName
),
halves AS (
    SELECT g.pkgName, min(m.date) AS half_date
    FROM games g
    JOIN ${months} m ON m.date > g.peak_date
    LEFT JOIN rates r ON r.pkgName = g.pkgName AND r.date = m.date
    WHERE coalesce(r.mau, 0) <= g.peak_mau / 2
    GROUP BY g.pkgName
)
SELECT * FROM games LEFT JOIN halves USING (pkgName)
