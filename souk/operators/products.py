"""Catalog rows: typing, ingest, audit times, first match and price lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import ids
from souk.functions import payload as J
from souk.functions.clock import instant_literal
from souk.operators.skew import left_lookup
from souk.schemas import CATALOG_COLUMNS, PRODUCT_FIELDS, PRODUCT_ROWS


def catalog_rows(rows: DataFrame) -> DataFrame:
    """Six product fields with the catalog's types, values unchanged."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                         for f in PRODUCT_ROWS.fields])


def stamp_audit_times(rows: DataFrame, at: dt.datetime) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to the run's instant ``at``.

    The instant is a literal fixed when the plan is built, so every row and
    every task (retries included) carries the same value.
    """
    t = instant_literal(at)
    return catalog_rows(rows).select(*PRODUCT_FIELDS, t.alias("created_at"),
                                     t.alias("updated_at"))


def product_json(rows: DataFrame) -> Column:
    """The six product fields as a JSON object; NULL fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in PRODUCT_FIELDS]))


def ingest_product_json(payloads: DataFrame, col: str = "payload") -> DataFrame:
    """Parse product JSON into typed catalog rows with a ``status``.

    Required keys are product_id, product_name, category, price and
    seller_id; if one is missing the status is ``missing_field``, and if one
    is a JSON null or can't be read as the column's type ``invalid_value``.
    The six value columns are then NULL.  A missing product_description
    becomes ``''``; an explicit JSON null stays NULL.  Price is read as DOUBLE
    and seller_id as BIGINT (numbers or numeric text).
    """
    d = F.col("_doc")
    required = ("product_id", "product_name", "category", "price", "seller_id")
    complete = J.is_object(d)
    for name in required:
        complete = complete & J.has_key(d, name)
    description = F.when(~J.has_key(d, "product_description"), F.lit("")).otherwise(
        F.try_variant_get(d, "$.product_description", "string"))
    values = {
        "product_id": F.try_variant_get(d, "$.product_id", "string"),
        "product_name": F.try_variant_get(d, "$.product_name", "string"),
        "product_description": description,
        "category": F.try_variant_get(d, "$.category", "string"),
        "price": F.try_variant_get(d, "$.price", "double"),
        "seller_id": F.try_variant_get(d, "$.seller_id", "bigint"),
    }
    readable = F.lit(True)
    for name in required:
        readable = readable & values[name].isNotNull()
    status = (F.when(~complete, "missing_field").when(~readable, "invalid_value").otherwise("ok"))
    return (payloads.withColumn("_doc", J.parse(F.col(col)))
            .withColumn("status", status)
            .select(*[F.when(F.col("status") == "ok", v).alias(k) for k, v in values.items()],
                    "status"))


def first_match(products: DataFrame) -> DataFrame:
    """One catalog row per ``product_id``.

    ``product_id`` is not a key: repriced copies and re-run appends repeat
    it.  The kept row has the earliest ``created_at``, then the lowest
    ``seller_id``, then the lowest ``price``; rows still tied are exact
    repeats in those columns.  ``min`` over a struct has a map-side partial
    step, so a product repeated many times never gathers in one task, and the
    choice does not depend on file or partition order.
    """
    order = ["created_at", "seller_id", "price", "product_name",
             "product_description", "category", "updated_at"]
    return (products.groupBy("product_id")
            .agg(F.min(F.struct(*order)).alias("_m"))
            .select(*[F.col(c) if c == "product_id" else F.col(f"_m.{c}").alias(c)
                      for c in CATALOG_COLUMNS]))


def first_prices(products: DataFrame) -> DataFrame:
    """``product_id``, ``price`` and ``seller_id`` of each :func:`first_match` row.

    Only the columns that decide are read, not names and descriptions.
    """
    return (products.groupBy("product_id")
            .agg(F.min(F.struct("created_at", "seller_id", "price")).alias("_m"))
            .select("product_id", "_m.price", "_m.seller_id"))


def attach_prices(requests: DataFrame, catalog: DataFrame, lookup: Column,
                  first_matched: bool = False) -> DataFrame:
    """Left-join requests to the first-match catalog row of their product.

    ``lookup`` says which rows need a lookup; the others get NULL price and
    seller.  Adds ``product_found``, ``price`` and ``seller_id``.  The
    product id must match exactly: case and spaces count.  A hot product can
    be split over several tasks (see :mod:`souk.operators.skew`).
    ``first_matched`` says the catalog already holds one row per id (a stored
    price table).
    """
    cat = ((catalog if first_matched else first_prices(catalog))
           .select(F.col("product_id").alias("_pid"), "price", "seller_id",
                   F.lit(True).alias("product_found")))
    left = requests.withColumn("_lookup", F.when(lookup, F.col("product_id")))
    joined = left_lookup(left, cat, "_lookup", "_pid")
    return (joined.withColumn("product_found", F.coalesce("product_found", F.lit(False)))
            .drop("_lookup", "_pid"))


def new_product_ids(request_id: Column) -> Column:
    """Product id of an accepted listing: replayable, never equal to a random id."""
    return ids.name_uuid(ids.PRODUCT_NAMESPACE, request_id)
