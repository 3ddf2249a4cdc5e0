"""Runnable jobs.  Each takes ``(spark, tables_dir)``, where ``tables_dir``
holds the marketplace tables as ``<name>.parquet``, and returns a DataFrame.

Jobs that produce outcomes write them once, below the folder named by
``spark.checkpoint.dir``, and return the written table: ids and clock
values are then fixed, a lost executor cannot change them, and anything
derived later (events, counts) is derived from what was written.
"""
