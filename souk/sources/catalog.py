"""The product catalog, partitioned by category.

The catalog's name is a view over a Parquet table of the session catalog that
holds its present version.  A new version is written in full beside the old one,
and then the view is pointed at it in one step, so the name always gives a
complete catalog: a write that fails midway changes nothing, and readers that
started on the old version can finish on it until the next replacement.  ``fmt`` can name another table format
(for example ``iceberg``) whose connector is on the class path and which
replaces tables itself.  Files are never deleted or overwritten by a replacement.

Rows can be appended as a named batch.  A batch has partitions of its own, so
appending it again, after a failure, replaces what the first try left.  One
job at a time may replace or compact a catalog while nothing is appended.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from souk.schemas import CATALOG_COLUMNS

log = logging.getLogger(__name__)

# The partition column that keeps appended batches apart; null for all other rows.
BATCH = "batch"
# The property of the view that names the version before the present one.
_PREVIOUS = "previous_version"

JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}


class CatalogMissingError(RuntimeError):
    """An append was asked for a catalog table that does not exist."""


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _version(spark: SparkSession, table: str) -> str | None:
    """The table that holds the present version; None when there is no such view."""
    if not table_exists(spark, table):
        return None
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    found = re.search(r"FROM (\S+)\s*$", about.get("View Text") or "")
    return found and found[1]


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop the table if it exists; no error when it is absent."""
    version = _version(spark, table)
    held = [version, _previous(spark, table)] if version else []
    spark.sql(f"DROP {'VIEW' if version else 'TABLE'} IF EXISTS {table}")
    for name in filter(None, held):
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _previous(spark: SparkSession, table: str) -> str | None:
    """The version before the present one, kept for readers that started on it."""
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(_PREVIOUS)


def _for_write(rows: DataFrame, *more: str) -> DataFrame:
    # Cluster rows by category so each task writes few partition folders;
    # the rebalance hint lets AQE split a heavy category over several tasks.
    return rows.select(*CATALOG_COLUMNS, *more).hint("rebalance", "category")


def create_or_replace(rows: DataFrame, table: str, location: str, fmt: str = "parquet") -> None:
    """Make ``table`` hold exactly ``rows``, partitioned by category.

    Nothing of an earlier table of that name survives, but it stays as it was
    until ``rows`` are written in full; they may be read from it.
    """
    if fmt == "parquet":
        _publish(_for_write(rows.withColumn(BATCH, F.lit(None).cast("string")), BATCH), table, location)
    else:
        _for_write(rows).writeTo(table).using(fmt).partitionedBy(F.col("category")).createOrReplace()


def _publish(rows: DataFrame, table: str, location: str) -> None:
    """Write ``rows`` as a new version of ``table``, then point the name at it."""
    spark = rows.sparkSession
    mark = uuid.uuid4().hex
    fresh, old = f"{table}_{mark[:12]}", _version(spark, table)
    (rows.write.format("parquet").partitionBy("category", BATCH)
     .option("path", f"{location.rstrip('/')}/{mark}").saveAsTable(fresh))
    if old is None:
        # A plain table of that name, made elsewhere, gives way to the view.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    # Altering a view is one step of the session catalog; replacing it would be two.
    definition = f"AS SELECT {', '.join(CATALOG_COLUMNS)} FROM {fresh}"
    spark.sql(f"{'CREATE' if old is None else 'ALTER'} VIEW {table} {definition}")
    if old:
        older = _previous(spark, table)
        spark.sql(f"ALTER VIEW {table} SET TBLPROPERTIES ('{_PREVIOUS}' = '{old}')")
        if older:
            spark.sql(f"DROP TABLE IF EXISTS {older}")


@contextmanager
def _replacing_own_partitions(spark: SparkSession) -> Iterator[None]:
    """Let an overwrite replace only partitions that it has rows for.

    Inserting into a table takes this from the session, not from the write.
    """
    name = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(name)
    spark.conf.set(name, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def append(rows: DataFrame, table: str, batch: str | None = None) -> int:
    """Append ``rows`` to an existing catalog table; no duplicate check.

    Raises :class:`CatalogMissingError`, writing nothing, when the table
    does not exist (a plain append would create it).  Rows appended as a
    ``batch``, ``<stream>-<number>``, replace those of an earlier try of that
    batch.  Returns the number of rows appended.
    """
    spark = rows.sparkSession
    if not table_exists(spark, table):
        raise CatalogMissingError(f"catalog table {table} does not exist")
    version = _version(spark, table) or table
    target_order = spark.table(version).columns
    seen = Observation("catalog_append")
    if BATCH in target_order:
        rows = _for_write(rows.withColumn(BATCH, F.lit(batch).cast("string")), BATCH)
    else:
        rows = _for_write(rows)
    data = rows.observe(seen, F.count(F.lit(1)).alias("rows")).select(*target_order)
    if batch is None:
        data.write.insertInto(version)
    else:
        with _replacing_own_partitions(spark):
            data.write.insertInto(version, overwrite=True)
    return int(seen.get["rows"])


def compact(spark: SparkSession, table: str, location: str) -> None:
    """Rewrite a Parquet catalog into few files, rows unchanged.

    The last batch of every stream keeps its own partitions, as it may still be
    appended again; earlier ones are merged with the rest.
    """
    version = _version(spark, table)
    spark.catalog.refreshTable(version or table)
    rows = scan(spark, version or table, *([BATCH] if version else []))
    if version is None:
        create_or_replace(rows, table, location)
        return
    parts = F.regexp_extract(BATCH, r"^(.*)-(\d+)$", 1), F.regexp_extract(BATCH, r"^(.*)-(\d+)$", 2)
    last = [r.last for r in rows.where(F.col(BATCH).isNotNull()).groupBy(parts[0].alias("stream"))
            .agg(F.max_by(BATCH, parts[1].try_cast("bigint")).alias("last")).collect()]
    _publish(_for_write(rows.withColumn(BATCH, F.when(F.col(BATCH).isin(last), F.col(BATCH))), BATCH),
             table, location)


def scan(spark: SparkSession, table: str, *more: str) -> DataFrame:
    """Every catalog row, columns in declared order, and then those named in ``more``.

    Partition folders cannot hold an empty value, so a category of ``''``
    is stored as the default partition and reads back as NULL; category is
    a required column, so NULL is mapped back to ``''``.
    """
    df = spark.table(table)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c == "category"
                       else F.col(c) for c in CATALOG_COLUMNS], *more)


def fresh_scan(spark: SparkSession, table: str):
    """A callable that reads ``table`` anew on every call.

    Streams take their catalog this way, so each micro-batch sees the rows
    appended since the last one (the cached file listing is refreshed).
    """

    def read() -> DataFrame:
        spark.catalog.refreshTable(_version(spark, table) or table)
        return scan(spark, table)

    return read


def catalog_json(rows: DataFrame) -> Column:
    """A catalog row as a JSON object: keys in table order, NULL fields left
    out, times as ISO-8601 UTC text cut to the millisecond."""
    return F.to_json(F.struct(*[F.col(c) for c in CATALOG_COLUMNS]), JSON_OPTIONS)


def export_json(rows: DataFrame, folder: str) -> str:
    """Write one JSON object per line to the new folder ``folder``.

    The rows are written by the executors in parallel; nothing is collected.
    """
    rows.select(catalog_json(rows).alias("value")).write.text(folder)
    return folder
