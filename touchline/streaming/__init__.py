"""Structured Streaming jobs.

Each module has a ``start_...`` function that maintains an output table from streaming DataFrames
of any source, and a job that replays a data folder's stored tables through that function.
No watermark is used, because late rows must never be dropped: every table converges to the same
result regardless of arrival order, micro-batch boundaries and restarts.
"""
