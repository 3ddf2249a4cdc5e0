"""souk: marketplace data jobs on Spark.

The package turns tables (or streams) of raw marketplace requests into
outcomes: purchases priced against the product catalog, listings appended
to the catalog, sign-ups, logins and logouts applied to the account tables.
Every request gets exactly one outcome row with a ``status`` that names the
first rule it broke, so bad input never fails a job.

Layout:

* ``functions`` - column expressions (JSON payload fields, token keys,
  deterministic ids, clocks).
* ``operators`` - DataFrame-to-DataFrame steps (validation, lookups,
  constraints, first-match, serial ids).
* ``plans`` - the route-level pipelines built from the operators.
* ``sources`` - table I/O: the partitioned catalog table, the account
  tables, the purchase-event sink.
* ``streaming`` - the same pipelines as Structured Streaming queries.
* ``jobs`` - runnable jobs that read the tables from a folder.
"""

__version__ = "0.1.0"
