"""The account store: users, sessions and visits tables.

By default each table is a Parquet folder below a root folder; the JDBC
helpers read and append the same tables in a relational database instead
(the JDBC driver jar must be on the class path).  Reads can be split into
ranges of an integer id so that many tasks read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.schemas import SESSIONS, USERS, VISITS
from souk.sources.fs import delete_path, path_exists

ACCOUNT_TABLES: dict[str, StructType] = {"users": USERS, "sessions": SESSIONS,
                                         "visits": VISITS}


class AccountStore:
    """Account tables stored as Parquet folders ``<root>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._created: list[str] = []

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def create_missing(self) -> list[str]:
        """Create each account table that does not exist yet, empty.

        Existing tables are kept as they are.  Returns the names created.
        """
        made = []
        for name, schema in ACCOUNT_TABLES.items():
            if not self.exists(name):
                self.spark.createDataFrame([], schema).write.parquet(self.path(name))
                made.append(name)
        self._created.extend(made)
        return made

    def drop_created(self) -> list[str]:
        """Drop, newest first, the tables this store created; returns their names.

        Tables that existed before are never touched.
        """
        dropped = []
        while self._created:
            name = self._created.pop()
            delete_path(self.spark, self.path(name))
            dropped.append(name)
        return dropped

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(ACCOUNT_TABLES[table]).parquet(self.path(table))

    def write_new(self, table: str, rows: DataFrame) -> None:
        """Create ``table`` from ``rows``; fails if it already exists."""
        rows.select(*ACCOUNT_TABLES[table].names).write.parquet(self.path(table))

    def append(self, table: str, rows: DataFrame) -> None:
        """Insert ``rows``; earlier rows are not touched."""
        if not self.exists(table):
            raise FileNotFoundError(f"account table {table} does not exist")
        (rows.select(*ACCOUNT_TABLES[table].names)
         .write.mode("append").parquet(self.path(table)))

    def read_in_ranges(self, table: str, column: str, parts: int) -> DataFrame:
        """Read ``table`` as ``parts`` ranges of ``column`` (see :func:`read_in_ranges`)."""
        return read_in_ranges(self.read(table), column, parts)


def read_in_ranges(table: DataFrame, column: str, parts: int) -> DataFrame:
    """``table`` split into ``parts`` contiguous ranges of ``column``, one per task.

    A file table is read once, in parallel by file splits, and range-
    partitioned on ``column``; the range bounds come from a sample of the
    ids, so the ranges hold similar row counts whatever the gaps between
    ids.  Every row lands in exactly one range, NULL ids in the first.
    """
    return table.repartitionByRange(max(1, int(parts)), F.col(column))


def read_jdbc_in_ranges(spark: SparkSession, url: str, table: str, column: str,
                        lower: int, upper: int, parts: int,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in parallel, one query per range of ``column``.

    ``lower`` and ``upper`` only set the stride: Spark's first range is open
    below and its last open above, so no row outside the bounds is lost.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=parts, properties=properties or {})


def append_jdbc(rows: DataFrame, url: str, table: str,
                properties: dict[str, str] | None = None) -> None:
    """Insert rows into a database table."""
    rows.write.jdbc(url, table, mode="append", properties=properties or {})
