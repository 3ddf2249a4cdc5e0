"""Raw request logs: one row per request."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per request id, keeping ``columns`` (``request_id`` first).

    A client retry repeats a request row exactly, so rows that share a
    request id are identical and a row-level ``distinct`` over the projected
    columns leaves exactly one per request.  It runs as a hash aggregate
    with no buffers: each map task drops its own copies before the shuffle,
    so even a request repeated millions of times sends at most one row per
    task to its reducer.
    """
    cols = list(columns) if columns else requests.columns
    if cols[0] != "request_id":
        cols = ["request_id"] + [c for c in cols if c != "request_id"]
    return requests.select(*cols).distinct()
