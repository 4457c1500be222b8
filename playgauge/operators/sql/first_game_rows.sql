SELECT * FROM app_usage
WHERE tdid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, tdid, appHash ORDER BY seq) = 1
    AND contains(type_code, 'T2')
