"""Lookup tables stored for many request batches.

The purchase pipeline joins every request batch to the session directory
(by token key) and to the first-match prices (by product id).  A job that
runs many batches against the same dimensions can store them once instead of
building them for each batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from souk.operators import products as P
from souk.operators import sessions as S


def _store(df: DataFrame, table: str, location: str) -> None:
    (df.write.format("parquet")
     .option("path", f"{location.rstrip('/')}/{uuid.uuid4().hex}").saveAsTable(table))


def store_price_table(products: DataFrame, table: str, location: str) -> None:
    """Store price and seller of each product's first-match row."""
    _store(P.first_prices(products), table, location)


def store_session_directory(sessions: DataFrame, users: DataFrame, table: str,
                            location: str) -> None:
    """Store the session directory, one row per token key."""
    _store(S.session_directory(sessions, users), table, location)


def read(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)
