"""Purchases: requests in, one priced outcome per request out.

For each purchase request the checks run in this order, and the first one
that fails names the outcome:

1. ``invalid_request`` - the body is not a JSON object whose ``product_id``
   is a JSON string;
2. ``no_token`` / ``invalid_session`` / ``user_not_found`` - the session
   check (see :mod:`souk.operators.sessions`);
3. ``forbidden_role`` - only customers buy;
4. ``product_not_found`` - no catalog row has exactly that product id;
5. ``ok`` - the sale: buyer from the session, price and seller from the
   first-match catalog row, and a ``sell_id`` derived from the request id,
   so a rerun reproduces it and consumers can drop repeated events.

Plan shape: requests are de-duplicated (hash aggregate), joined once to the
session directory on the normalised token and once to the first-match
catalog on product id.  Both lookups are equi-joins that AQE turns into
broadcast joins when the dimension side is small at run time and keeps as
skew-split sort-merge joins when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions import ids
from souk.functions.clock import utc_wall_time
from souk.operators import products as P
from souk.operators import sessions as S
from souk.operators.requests import distinct_requests
from souk.operators.validation import with_purchase_fields

BUYER_ROLE = "customer"

OUTCOME_COLUMNS = ["request_id", "status", "customer_id", "product_id", "sell_id",
                   "price", "seller_id"]
EVENT_COLUMNS = ["customer_id", "product_id", "sell_id", "price", "seller_id"]


def sale_id(request_id):
    """The ``sell_id`` of a request: a UUID derived from its request id."""
    return ids.name_uuid(ids.SALE_NAMESPACE, request_id)


def _session_stage(spark: SparkSession, requests: DataFrame, sessions: DataFrame,
                   users: DataFrame, at_request_time: bool,
                   directory: DataFrame | None = None) -> DataFrame:
    needed = ["request_id", "session_token", "payload"] + ["received_at"] * at_request_time
    req = with_purchase_fields(distinct_requests(requests, *needed))
    if directory is None:
        directory = S.session_directory(sessions, users)
    joined = S.attach_sessions(req, directory)
    t = utc_wall_time(spark, F.col("received_at")) if at_request_time else None
    status = (F.when(~F.col("payload_ok"), "invalid_request")
              .otherwise(S.session_status(t)))
    return joined.withColumn("pre_status", status)


def process_purchases(requests: DataFrame, sessions: DataFrame, users: DataFrame,
                      products: DataFrame, at_request_time: bool = False,
                      directory: DataFrame | None = None,
                      prices: DataFrame | None = None) -> DataFrame:
    """One outcome row per distinct purchase request.

    With ``at_request_time`` the session must also be live (24-hour lifetime,
    not logged out) at the request's own ``received_at``; the check comes
    right after the token lookup.
    A stored session directory and price table (see
    :mod:`souk.sources.dimensions`) can be passed as ``directory`` and
    ``prices``; they then replace ``sessions``/``users`` and ``products``.
    Columns: see :data:`OUTCOME_COLUMNS`.
    """
    spark = requests.sparkSession
    staged = _session_stage(spark, requests, sessions, users, at_request_time, directory)
    priced = P.attach_prices(staged, products if prices is None else prices,
                             F.col("payload_ok"), first_matched=prices is not None)
    role_ok = F.coalesce(F.col("user_role") == BUYER_ROLE, F.lit(False))
    status = (F.when(F.col("pre_status") != "ok", F.col("pre_status"))
              .when(~role_ok, "forbidden_role")
              .when(~F.col("product_found"), "product_not_found")
              .otherwise("ok"))
    out = priced.withColumn("status", status)
    ok = F.col("status") == "ok"
    return out.select(
        "request_id", "status",
        F.when(ok, F.col("user_id")).alias("customer_id"),
        "product_id",
        F.when(ok, sale_id(F.col("request_id"))).alias("sell_id"),
        F.when(ok, F.col("price")).alias("price"),
        F.when(ok, F.col("seller_id")).alias("seller_id"))


def status_counts(outcomes: DataFrame) -> DataFrame:
    """Requests per outcome status; the counts add up to the distinct requests."""
    return outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def accepted_events(outcomes: DataFrame) -> DataFrame:
    """The purchase events of the accepted outcomes, keyed by request id."""
    return (outcomes.where(F.col("status") == "ok")
            .select("request_id", *EVENT_COLUMNS))


def encode_events(events: DataFrame) -> DataFrame:
    """Each event as UTF-8 JSON bytes with keys in event order.

    Columns: ``request_id`` and ``value``.  Every event field is non-null,
    so all five keys are always present.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS])).cast("binary")
    return events.select("request_id", value.alias("value"))


def price_lookup(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Price and seller for each valid purchase request, whatever its session."""
    req = with_purchase_fields(distinct_requests(
        requests, "request_id", "payload")).where(F.col("payload_ok"))
    priced = P.attach_prices(req, products, F.lit(True))
    return priced.select("request_id", "product_id", "price", "seller_id")


def unknown_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Valid purchase requests whose product id is in no catalog row."""
    req = with_purchase_fields(distinct_requests(
        requests, "request_id", "payload")).where(F.col("payload_ok"))
    known = products.select("product_id")
    return req.join(known, "product_id", "left_anti").select("request_id", "product_id")


def role_gate(resolved: DataFrame, allowed_roles: tuple[str, ...]) -> DataFrame:
    """``allowed`` for each resolved caller: the stored role is one of ``allowed_roles``."""
    return resolved.select(
        "request_id", "user_role",
        F.coalesce(F.col("user_role").isin(*allowed_roles), F.lit(False)).alias("allowed"))
