"""Structured Streaming jobs that keep published tables up to date.

Each job has a ``start_*`` function that takes any streaming DataFrame and returns the running
query, and a ``stream_*`` function that backfills from a stored table and returns the result.
No job sets a watermark, because source data can arrive arbitrarily late.
"""
