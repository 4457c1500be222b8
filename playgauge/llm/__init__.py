"""Operators that turn raw web pages and documents into training data for language models.

All operators follow these conventions, in addition to those in their own docstrings:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Rows are not deduplicated on the basis of equal or null IDs.
- An empty input produces an empty result with the usual schema.
- Output columns overwrite input columns of the same name. Other extra columns have no effect.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.

No other module in the library imports this package.
"""
