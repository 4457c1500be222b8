WITH app_usage AS ${loaded_usage}
SELECT * FROM ${game_catalog}
