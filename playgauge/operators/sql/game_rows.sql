SELECT * FROM app_usage WHERE contains(type_code, 'T2')
