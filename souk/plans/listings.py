"""Listings: validate and authorise product requests, append accepted ones.

For each listing request the first failed check names the outcome:
``invalid_request`` (body not an object with string product_name,
product_description and category and a numeric price), the session check
(``no_token``, ``invalid_session``, ``user_not_found``), ``forbidden_role``
(only sellers and admins list), else ``ok``.  An accepted request becomes a
catalog row with a new product id and the caller as seller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.clock import utc_wall_time
from souk.operators import products as P
from souk.operators import sessions as S
from souk.operators.requests import distinct_requests
from souk.operators.validation import with_coerced_listing_fields, with_listing_fields

LISTING_ROLES = ("seller", "admin")
LISTING_FIELDS = ["product_name", "product_description", "category", "price"]
OUTCOME_COLUMNS = ["request_id", "status", "product_id", "product_name",
                   "product_description", "category", "price", "seller_id"]


def _resolved(requests: DataFrame, sessions: DataFrame, users: DataFrame,
              directory: DataFrame | None = None) -> DataFrame:
    req = distinct_requests(requests, "request_id", "session_token", "payload", "received_at")
    if directory is None:
        directory = S.session_directory(sessions, users)
    return S.attach_sessions(req, directory)


def add_products(requests: DataFrame, sessions: DataFrame, users: DataFrame,
                 at_request_time: bool = False, directory: DataFrame | None = None
                 ) -> DataFrame:
    """One outcome per distinct listing request; ``ok`` rows carry the new product.

    With ``at_request_time`` the session must be live at the request's own
    ``received_at``.  The price is kept as DOUBLE, never narrowed.  A stored
    session directory (see :mod:`souk.sources.dimensions`) can replace
    ``sessions`` and ``users``.
    """
    spark = requests.sparkSession
    joined = with_listing_fields(_resolved(requests, sessions, users, directory))
    t = utc_wall_time(spark, F.col("received_at")) if at_request_time else None
    role_ok = F.coalesce(F.col("user_role").isin(*LISTING_ROLES), F.lit(False))
    status = (F.when(~F.col("payload_ok"), "invalid_request")
              .otherwise(F.when(S.session_status(t) != "ok", S.session_status(t))
                         .when(~role_ok, "forbidden_role")
                         .otherwise("ok")))
    out = joined.withColumn("status", status)
    ok = F.col("status") == "ok"
    return out.select(
        "request_id", "status",
        F.when(ok, P.new_product_ids(F.col("request_id"))).alias("product_id"),
        *[F.when(ok, F.col(c)).alias(c) for c in LISTING_FIELDS[:3]],
        F.when(ok, F.col("price")).alias("price"),
        F.when(ok, F.col("user_id")).alias("seller_id"))


def catalog_rows_of(outcomes: DataFrame, at: dt.datetime) -> DataFrame:
    """Catalog rows for the accepted listings, stamped with the run instant."""
    ok = outcomes.where(F.col("status") == "ok")
    return P.stamp_audit_times(ok, at)


def product_records(outcomes: DataFrame) -> DataFrame:
    """The catalog fields of each accepted listing, keyed by request id."""
    return (outcomes.where(F.col("status") == "ok")
            .select("request_id", "product_id", "product_name", "product_description",
                    "category", "price", "seller_id"))


def listing_validation(requests: DataFrame) -> DataFrame:
    """Whether each listing body is valid, with its price when it is."""
    req = with_listing_fields(distinct_requests(requests, "request_id", "payload"))
    return req.select("request_id", F.col("payload_ok").alias("valid"),
                      F.when(F.col("payload_ok"), F.col("price")).alias("price"))


def coerced_fields(requests: DataFrame, narrow_price: bool = False) -> DataFrame:
    """The catalog writer's lenient price and description of each listing body."""
    req = with_coerced_listing_fields(distinct_requests(requests, "request_id", "payload"),
                                      narrow_price=narrow_price)
    return req.select("request_id", "price", "product_description")


def listing_callers(requests: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """The session check of each listing request, with the caller's role when ok."""
    joined = _resolved(requests, sessions, users)
    status = S.session_status()
    return joined.select("request_id", status.alias("status"),
                         F.when(status == "ok", F.col("user_role")).alias("user_role"))
