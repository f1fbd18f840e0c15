"""Runnable jobs: each takes ``(spark, data_dir)``, reads the input tables
from ``data_dir`` and returns its result as a DataFrame.

Jobs that must leave tables behind (logs, reports, stores, outboxes) write
them below a fresh folder of the shared root named by
``spark.checkpoint.dir`` and return the table as read back.

Modules also hold reference SQL (``*_SQL`` constants) that states the same
result over the input tables registered as views; the tests run it on
DuckDB and compare.
"""
