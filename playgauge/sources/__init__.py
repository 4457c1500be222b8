"""Readers for shards and tables, and writers for results partitioned by month."""
