"""Statistical models of games and users. Data stays in Spark; only fitted parameters are collected."""
