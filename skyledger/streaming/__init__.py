"""Structured Streaming jobs that keep warehouse tables up to date.

Late data is not dropped, so streams have no watermark by default. State keyed by city, run or API
call lives in Spark's state store. State keyed by city and hour would outgrow it, so it is kept in
partitioned tables, from which each micro-batch reads only the affected dates. All updates are
idempotent, which gives exactly-once results when restarting from a checkpoint.

Each job exposes ``start(stream, warehouse, ...)`` and ``read(warehouse)``.
"""
