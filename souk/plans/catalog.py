"""Catalog pipelines: initialise, list, and rebuild with listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from souk.operators import products as P
from souk.plans import listings
from souk.sources import catalog as store


def init_catalog(rows: DataFrame, table: str, location: str, at: dt.datetime,
                 fmt: str = "parquet") -> DataFrame:
    """Replace ``table`` by the six product fields of ``rows``.

    Every row gets ``created_at = updated_at = at``.  Rows added to an
    earlier table of that name are lost; call it only to start afresh.
    Returns the new table as read back.
    """
    spark = rows.sparkSession
    store.create_or_replace(P.stamp_audit_times(rows, at), table, location, fmt)
    return store.scan(spark, table)


def list_products(spark: SparkSession, table: str) -> DataFrame:
    """Every catalog row as one JSON object in column ``json``."""
    df = store.scan(spark, table)
    return df.select(store.catalog_json(df).alias("json"))


def add_listings(requests: DataFrame, sessions: DataFrame, users: DataFrame, table: str,
                 at: dt.datetime, outcome_path: str, at_request_time: bool = False) -> DataFrame:
    """Run :func:`souk.plans.listings.add_products` and append the accepted rows.

    Fails before any work when the catalog table is missing.  Outcomes are
    written once to ``outcome_path`` and the catalog rows are derived from
    what was written, so the appended product ids are exactly the outcome's.
    Returns the written outcomes.
    """
    spark = requests.sparkSession
    if not store.table_exists(spark, table):
        raise store.CatalogMissingError(f"catalog table {table} does not exist")
    outcomes = listings.add_products(requests, sessions, users, at_request_time)
    outcomes.write.parquet(outcome_path)
    written = spark.read.schema(outcomes.schema).parquet(outcome_path)
    store.append(listings.catalog_rows_of(written, at), table)
    return written
