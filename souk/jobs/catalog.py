"""Catalog and listing jobs over a folder of tables.

Each job keeps its catalog table under a table name and folder of its own,
made for the run, so runs never touch each other's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from souk.functions.clock import run_instant
from souk.operators import products as P
from souk.plans import catalog as plan
from souk.plans import listings
from souk.plans.purchases import role_gate
from souk.schemas import CATALOG_COLUMNS, PRODUCT_FIELDS
from souk.session import new_work_dir
from souk.sources import catalog as store
from souk.sources.tables import TableFolder


def _table_name() -> str:
    return f"souk_catalog_{uuid.uuid4().hex[:12]}"


def _stored_catalog(spark: SparkSession, products: DataFrame) -> str:
    """A new catalog table holding ``products`` as they are; returns its name."""
    table = _table_name()
    store.create_or_replace(products, table, new_work_dir(spark, "catalog"))
    return table


def catalog_seed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six product fields of every catalog row, with the catalog's types."""
    return P.catalog_rows(TableFolder(spark, tables_dir).products)


def audit_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product stamped with this run's instant as created and updated time."""
    return P.stamp_audit_times(TableFolder(spark, tables_dir).products, run_instant())


def catalog_create_or_replace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products written as the catalog table, twice: the second replaces the first."""
    products = TableFolder(spark, tables_dir).products
    table = _table_name()
    location = new_work_dir(spark, "catalog")
    store.create_or_replace(products, table, location)
    store.create_or_replace(products, table, location)
    return store.scan(spark, table)


def catalog_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of a catalog table stored from the products."""
    products = TableFolder(spark, tables_dir).products
    return store.scan(spark, _stored_catalog(spark, products))


def catalog_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A catalog of the products with the products appended once more."""
    products = TableFolder(spark, tables_dir).products
    table = _stored_catalog(spark, products)
    store.append(products, table)
    return store.scan(spark, table)


def catalog_compact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog after its many small files were merged into few."""
    products = TableFolder(spark, tables_dir).products
    table, location = _table_name(), new_work_dir(spark, "catalog")
    # Several appends leave files of their own in each category.
    store.create_or_replace(products.limit(0), table, location)
    for part in products.randomSplit([1.0] * 4, seed=1):
        store.append(part, table)
    store.compact(spark, table, location)
    return store.scan(spark, table)


def catalog_exists_guard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the products to a catalog table, refusing when it is missing.

    One row: whether the table existed, rows appended, whether it exists after.
    """
    products = TableFolder(spark, tables_dir).products
    table = _stored_catalog(spark, products)
    return guarded_append(spark, products, table)


def catalog_drop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop a catalog table stored from the products, then drop it again.

    The second drop finds no table and is not an error.  One row per drop:
    whether the table existed and how many rows it held before, and whether
    it exists after.
    """
    products = TableFolder(spark, tables_dir).products
    table = _stored_catalog(spark, products)
    report = []
    for step in ("drop", "drop_absent"):
        existed = store.table_exists(spark, table)
        rows = store.scan(spark, table).count() if existed else 0
        store.drop_table(spark, table)
        report.append((step, existed, rows, store.table_exists(spark, table)))
    return spark.createDataFrame(report, "step string, existed_before boolean, "
                                 "rows_before bigint, exists_after boolean")


def guarded_append(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Append ``rows`` unless ``table`` is missing; report what happened as one row."""
    existed = store.table_exists(spark, table)
    try:
        appended = store.append(rows, table)
    except store.CatalogMissingError as err:
        store.log.error("append refused: %s", err)
        appended = 0
    result = Row(table_existed=existed, rows_appended=appended,
                 exists_after=store.table_exists(spark, table))
    return spark.createDataFrame(
        [result], "table_existed boolean, rows_appended bigint, exists_after boolean")


def catalog_json_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog written as JSON lines to a new folder, and the lines read back."""
    products = TableFolder(spark, tables_dir).products
    folder = store.export_json(products, new_work_dir(spark, "catalog-json"))
    return spark.read.text(folder).select(F.col("value").alias("json"))


def list_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog row as one JSON object."""
    products = TableFolder(spark, tables_dir).products
    return products.select(store.catalog_json(products).alias("json"))


def init_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new catalog table from the product fields, stamped with this run's instant."""
    products = TableFolder(spark, tables_dir).products.select(*PRODUCT_FIELDS)
    return plan.init_catalog(products, _table_name(), new_work_dir(spark, "catalog"),
                             run_instant())


# ---------------------------------------------------------------- listings

def _listing_run(spark: SparkSession, tables_dir: str, at_request_time: bool = False):
    t = TableFolder(spark, tables_dir)
    table = _stored_catalog(spark, t.products)
    outcomes = plan.add_listings(t.product_requests, t.sessions, t.users, table,
                                 run_instant(), new_work_dir(spark, "listing-outcomes"),
                                 at_request_time=at_request_time)
    return outcomes, table


def add_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing outcomes; accepted listings are appended to a catalog of the products."""
    return _listing_run(spark, tables_dir)[0]


def add_products_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing outcomes with sessions refused when not live at request time."""
    return _listing_run(spark, tables_dir, at_request_time=True)[0]


def catalog_rebuild_with_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the catalog from the products, add accepted listings, return the catalog."""
    t = TableFolder(spark, tables_dir)
    at = run_instant()
    table = _table_name()
    plan.init_catalog(t.products.select(*PRODUCT_FIELDS), table,
                      new_work_dir(spark, "catalog"), at)
    plan.add_listings(t.product_requests, t.sessions, t.users, table, at,
                      new_work_dir(spark, "listing-outcomes"))
    return store.scan(spark, table).select(*CATALOG_COLUMNS)


def listing_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing requests per outcome status."""
    t = TableFolder(spark, tables_dir)
    outcomes = listings.add_products(t.product_requests, t.sessions, t.users)
    return outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def product_record_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog fields built for each accepted listing."""
    t = TableFolder(spark, tables_dir)
    return listings.product_records(
        listings.add_products(t.product_requests, t.sessions, t.users))


def product_request_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each listing body is valid, and its price."""
    return listings.listing_validation(TableFolder(spark, tables_dir).product_requests)


def product_field_coerce_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing body's price and description as the catalog writer reads them."""
    return listings.coerced_fields(TableFolder(spark, tables_dir).product_requests)


def session_to_role_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session check of each listing request, with the caller's role."""
    t = TableFolder(spark, tables_dir)
    return listings.listing_callers(t.product_requests, t.sessions, t.users)


def listing_role_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For listing callers with a valid session: may they list?"""
    callers = session_to_role_job(spark, tables_dir).where(F.col("status") == "ok")
    return role_gate(callers, listings.LISTING_ROLES)

