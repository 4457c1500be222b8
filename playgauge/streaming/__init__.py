"""Structured Streaming jobs whose persisted results match those of the batch operators.

Late records are never dropped, so no watermarks are used. Results are independent of arrival order,
micro-batch size and restarts.
"""
