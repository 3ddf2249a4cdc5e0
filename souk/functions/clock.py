"""Clock handling: one instant per job run, and UTC wall time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def run_instant(at: dt.datetime | None = None) -> dt.datetime:
    """The instant a job run stamps on every row it writes (UTC)."""
    if at is None:
        return dt.datetime.now(dt.timezone.utc)
    if at.tzinfo is None:
        return at.replace(tzinfo=dt.timezone.utc)
    return at.astimezone(dt.timezone.utc)


def instant_literal(at: dt.datetime) -> Column:
    """``at`` as a TIMESTAMP literal: the same value in every row and task."""
    return F.lit(run_instant(at).isoformat()).cast("timestamp")


def utc_wall_time(spark: SparkSession, instant: Column) -> Column:
    """A TIMESTAMP instant as TIMESTAMP_NTZ wall-clock time in UTC."""
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    local = instant.cast("timestamp_ntz")
    if zone in ("UTC", "Z", "Etc/UTC", "GMT", "+00:00"):
        return local
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)


def utc_wall_literal(at: dt.datetime) -> Column:
    """An instant as a TIMESTAMP_NTZ literal in UTC wall time."""
    naive = run_instant(at).replace(tzinfo=None)
    return F.lit(naive.isoformat(sep=" ")).cast("timestamp_ntz")
