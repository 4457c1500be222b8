SELECT DISTINCT date, month, tdid
FROM app_usage JOIN ${months} USING (date)
WHERE tdid IS NOT NULL
