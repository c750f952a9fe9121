"""Named queries: functions that take ``(spark, data_dir)`` and read a directory of input tables.

Each subpackage defines its queries in ``queries.py``. A query with a deterministic result has a
``.sql`` file of the same name with a reference implementation in DuckDB SQL; tests compare the two.

Queries that wrap a job, stream or model run it in a new scratch warehouse and return the stored
output. The input directory is never modified.
"""
