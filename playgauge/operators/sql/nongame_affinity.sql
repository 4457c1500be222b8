WITH games AS (
    SELECT date, tdid, pkgName, count(*) OVER (PARTITION BY date, pkgName) AS cover_num
    FROM ${holdings}
),
interests AS (
    SELECT date, tdid, type_code AS other_code,
        count(*) OVER (PARTITION BY date, type_code) AS other_num
    FROM app_usage
    WHERE tdid IS NOT NULL AND NOT contains(type_code, 'T2')
    GROUP BY date, tdid, type_code
)
SELECT date, pkgName, other_code, count(*) AS both_num, cover_num, count(*) / cover_num AS share,
    count(*) / cover_num / (other_num / user_num) AS lift
FROM games JOIN interests USING (date, tdid) JOIN ${panel_size} USING (date)
GROUP BY date, pkgName, other_code, cover_num, other_num, user_num
