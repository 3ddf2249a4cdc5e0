"""Purchase jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.jobs.common import write_once
from souk.operators import products as P
from souk.operators import sessions as S
from souk.operators.requests import distinct_requests
from souk.operators.validation import with_purchase_fields
from souk.plans import purchases as plan
from souk.session import new_work_dir
from souk.sources import sinks
from souk.sources.tables import TableFolder


def _outcomes(spark: SparkSession, tables_dir: str, at_request_time: bool = False) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return plan.process_purchases(t.purchase_requests, t.sessions, t.users, t.products,
                                  at_request_time=at_request_time)


def process_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every purchase request, written once and read back."""
    return write_once(_outcomes(spark, tables_dir), "purchase-outcomes")


def process_purchases_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase outcomes with sessions refused when not live at request time."""
    return write_once(_outcomes(spark, tables_dir, at_request_time=True),
                      "purchase-outcomes-timed")


def purchase_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many purchase requests were accepted, and why the rest were refused."""
    return plan.status_counts(process_purchases_job(spark, tables_dir))


def purchase_event_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The priced purchase event of every accepted request."""
    return plan.accepted_events(process_purchases_job(spark, tables_dir))


def sale_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``sell_id`` given to each accepted purchase."""
    return plan.accepted_events(process_purchases_job(spark, tables_dir)).select(
        "request_id", "sell_id")


def purchase_json_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted purchase event as UTF-8 JSON bytes."""
    return plan.encode_events(purchase_event_build_job(spark, tables_dir))


def purchase_request_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each purchase body is valid, and the product id it asks for."""
    t = TableFolder(spark, tables_dir)
    req = with_purchase_fields(distinct_requests(
        t.purchase_requests, "request_id", "payload"))
    return req.select("request_id", F.col("payload_ok").alias("valid"), "product_id")


def purchase_price_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and seller of the product each valid purchase request names."""
    t = TableFolder(spark, tables_dir)
    return plan.price_lookup(t.purchase_requests, t.products)


def purchase_unknown_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid purchase requests for products that are not in the catalog."""
    t = TableFolder(spark, tables_dir)
    return plan.unknown_products(t.purchase_requests, t.products)


def first_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with one row per product id, as purchases price against it."""
    return P.first_match(TableFolder(spark, tables_dir).products)


def purchase_role_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For purchase callers with a valid session: may they buy?"""
    t = TableFolder(spark, tables_dir)
    req = distinct_requests(t.purchase_requests, "request_id", "session_token")
    joined = S.attach_sessions(req, S.session_directory(t.sessions, t.users))
    resolved = joined.where(S.session_status() == "ok")
    return plan.role_gate(resolved, (plan.BUYER_ROLE,))


def publish_purchase_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one message per accepted purchase to a folder sink; read them back."""
    messages = plan.encode_events(plan.accepted_events(process_purchases_job(spark, tables_dir)))
    folder = sinks.publish_to_folder(messages, new_work_dir(spark, "purchase-messages"))
    return sinks.read_folder(spark, folder)


def purchase_event_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message values a run publishes to the purchases sink."""
    return publish_purchase_events_job(spark, tables_dir).select("value")
