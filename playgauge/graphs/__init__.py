"""Graphs of packages and games, analysed with joins and aggregates."""
