SELECT * FROM app_usage
QUALIFY row_number() OVER (PARTITION BY date, tdid, pkgName, appHash ORDER BY seq) = 1
