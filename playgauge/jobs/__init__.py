"""Batch jobs that write results and keep stored tables up to date. All are safe to rerun."""
