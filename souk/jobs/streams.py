"""Streaming jobs over a folder of tables.

The request table of the folder is the stream source; each job runs its
stream until everything present is processed (``availableNow``), then
returns what the stream wrote.  Restarting on the same checkpoint and
folders continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.functions.clock import run_instant
from souk.schemas import (LISTING_OUTCOMES, LOGIN_OUTCOMES, PURCHASE_MESSAGES,
                          REGISTRATION_RESULTS, SESSIONS, USERS)
from souk.session import new_work_dir
from souk.sources import catalog as catalog_store
from souk.sources.sinks import decode_events
from souk.sources.tables import TableFolder
from souk.streaming import pipelines as P
from souk.streaming.batches import BatchTable


def purchase_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced events of the accepted purchase requests, as the stream emitted them."""
    t = TableFolder(spark, tables_dir)
    work = new_work_dir(spark, "purchase-stream")
    messages = BatchTable(spark, f"{work}/messages", PURCHASE_MESSAGES)
    P.start_purchase_stream(spark, tables_dir, lambda: t.sessions, lambda: t.users,
                            lambda: t.products, messages, f"{work}/checkpoint").awaitTermination()
    return decode_events(messages.read())


def listing_stream_job(spark: SparkSession, tables_dir: str,
                       at_request_time: bool = False) -> DataFrame:
    """Listing outcomes of the stream; accepted listings join a catalog of the products."""
    t = TableFolder(spark, tables_dir)
    work = new_work_dir(spark, "listing-stream")
    table = f"souk_catalog_{work.rsplit('-', 1)[-1][:12]}"
    catalog_store.create_or_replace(t.products, table, f"{work}/catalog")
    outcomes = BatchTable(spark, f"{work}/outcomes", LISTING_OUTCOMES)
    P.start_listing_stream(spark, tables_dir, lambda: t.sessions, lambda: t.users, table,
                           outcomes, f"{work}/checkpoint", at=run_instant(),
                           at_request_time=at_request_time).awaitTermination()
    return outcomes.read()


def listing_stream_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing stream with sessions checked at each request's own time."""
    return listing_stream_job(spark, tables_dir, at_request_time=True)


def registration_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up outcomes of the stream; accepted users are appended as it goes."""
    t = TableFolder(spark, tables_dir)
    work = new_work_dir(spark, "registration-stream")
    outcomes = BatchTable(spark, f"{work}/outcomes", REGISTRATION_RESULTS)
    new_users = BatchTable(spark, f"{work}/users", USERS)
    P.start_registration_stream(spark, tables_dir, lambda: t.users, outcomes, new_users,
                                f"{work}/checkpoint").awaitTermination()
    return outcomes.read().drop("password_hash")


def login_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login outcomes of the stream; one new session per accepted attempt."""
    t = TableFolder(spark, tables_dir)
    work = new_work_dir(spark, "login-stream")
    outcomes = BatchTable(spark, f"{work}/outcomes", LOGIN_OUTCOMES)
    new_sessions = BatchTable(spark, f"{work}/sessions", SESSIONS)
    P.start_login_stream(spark, tables_dir, lambda: t.users, outcomes, new_sessions,
                         f"{work}/checkpoint").awaitTermination()
    return outcomes.read()


def logout_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sessions table with the stream's logouts merged in."""
    t = TableFolder(spark, tables_dir)
    work = new_work_dir(spark, "logout-stream")
    updates = BatchTable(spark, f"{work}/session-ends", P.SESSION_END_UPDATES)
    P.start_logout_stream(spark, tables_dir, lambda: t.sessions, updates,
                          f"{work}/checkpoint").awaitTermination()
    return P.sessions_with_logouts(t.sessions, updates)
