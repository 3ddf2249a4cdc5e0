"""Purchases, listings, sign-ups, logins and logouts as streams.

Each ``start_*`` function starts a streaming query over a folder of request
files and returns it; the tables the stream writes are :class:`BatchTable`
objects (see :mod:`souk.streaming.batches`), and the dimension tables are
passed as callables so each micro-batch reads them afresh.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from souk.functions.clock import run_instant
from souk.operators import sessions as S
from souk.plans import accounts as account_plan
from souk.plans import listings as listing_plan
from souk.plans import purchases as purchase_plan
from souk.schemas import (LOGIN_ATTEMPTS, LOGOUT_REQUESTS, PRODUCT_REQUESTS,
                          PURCHASE_REQUESTS, REGISTRATION_REQUESTS)
from souk.sources import catalog as catalog_store
from souk.sources import sinks
from souk.streaming.batches import BatchTable, request_stream, run

Table = Callable[[], DataFrame]

# What the logout stream records per batch: a session and its latest logout.
SESSION_END_UPDATES = StructType([StructField("session_token", StringType()),
                                  StructField("new_end", TimestampNTZType())])


def start_purchase_stream(spark: SparkSession, source: str, sessions: Table, users: Table,
                          products: Table, messages: BatchTable, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True,
                          kafka_servers: str | None = None,
                          directory: Table | None = None,
                          prices: Table | None = None) -> StreamingQuery:
    """Priced purchase events as purchase requests arrive.

    Each micro-batch is priced against the catalog as it is when the batch
    runs (``products`` is called per batch).  Accepted requests become
    keyless JSON messages in ``messages``; refused ones leave no trace.
    With ``kafka_servers`` each batch's messages are also published to the
    purchases topic; Kafka delivery is at least once, and a repeated message
    carries the same ``sell_id``.  ``directory`` and ``prices`` are as in
    :func:`purchase_batch_handler`.
    """
    stream = request_stream(spark, source, "purchase_requests", PURCHASE_REQUESTS,
                            max_files_per_trigger)
    handler = purchase_batch_handler(sessions, users, products, messages, kafka_servers,
                                     directory, prices)
    return run(stream, handler, checkpoint, available_now)


def purchase_batch_handler(sessions: Table, users: Table, products: Table,
                           messages: BatchTable, kafka_servers: str | None = None,
                           directory: Table | None = None, prices: Table | None = None
                           ) -> Callable[[DataFrame, int], None]:
    """What the purchase stream does with one micro-batch of new requests.

    ``directory`` and ``prices`` may read stored lookup tables (see
    :mod:`souk.sources.dimensions`) in place of ``sessions``/``users`` and
    ``products``; the tables must be rewritten when the catalog or the
    sessions change.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if directory is not None and prices is not None:
            outcomes = purchase_plan.process_purchases(batch, None, None, None,
                                                       directory=directory(), prices=prices())
        else:
            outcomes = purchase_plan.process_purchases(batch, sessions(), users(), products())
        events = purchase_plan.accepted_events(outcomes)
        messages.write(purchase_plan.encode_events(events), batch_id)
        if kafka_servers:
            sinks.publish_to_kafka(messages.read_batch(batch_id), kafka_servers)

    return per_batch


def start_listing_stream(spark: SparkSession, source: str, sessions: Table, users: Table,
                         catalog_table: str, outcomes: BatchTable, checkpoint: str,
                         at: dt.datetime | None = None,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True,
                         at_request_time: bool = False) -> StreamingQuery:
    """Listing outcomes as listing requests arrive; accepted ones join the catalog.

    Outcomes are written first and the catalog rows derived from them.  A
    replayed batch replaces what its first try appended, so nothing is added
    twice and the catalog need not be searched for it.
    """
    stream = request_stream(spark, source, "product_requests", PRODUCT_REQUESTS,
                            max_files_per_trigger)
    handler = listing_batch_handler(spark, sessions, users, catalog_table, outcomes, at,
                                    at_request_time)
    return run(stream, handler, checkpoint, available_now)


def listing_batch_handler(spark: SparkSession, sessions: Table, users: Table,
                          catalog_table: str, outcomes: BatchTable,
                          at: dt.datetime | None = None,
                          at_request_time: bool = False) -> Callable[[DataFrame, int], None]:
    """What the listing stream does with one micro-batch of new requests.

    With ``at_request_time`` a session must be live when each request was
    received, as in :func:`souk.plans.listings.add_products`.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if not catalog_store.table_exists(spark, catalog_table):
            raise catalog_store.CatalogMissingError(catalog_table)
        result = listing_plan.add_products(batch, sessions(), users(), at_request_time)
        outcomes.write(result, batch_id)
        written = outcomes.read_batch(batch_id)
        rows = listing_plan.catalog_rows_of(written, at or run_instant())
        # The folder of the outcomes tells this stream's batches from another's.
        stream = hashlib.md5(outcomes.path.encode()).hexdigest()
        catalog_store.append(rows, catalog_table, batch=f"{stream}-{batch_id}")

    return per_batch


def start_registration_stream(spark: SparkSession, source: str, users: Table,
                              outcomes: BatchTable, new_users: BatchTable, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Sign-up outcomes as requests arrive; accepted users are appended.

    A batch sees the stored users plus the users of all earlier batches, so
    a login taken earlier in the stream is a duplicate, and serial ids keep
    counting across batches.
    """
    stream = request_stream(spark, source, "registration_requests", REGISTRATION_REQUESTS,
                            max_files_per_trigger)
    handler = registration_batch_handler(users, outcomes, new_users)
    return run(stream, handler, checkpoint, available_now)


def registration_batch_handler(users: Table, outcomes: BatchTable,
                               new_users: BatchTable) -> Callable[[DataFrame, int], None]:
    """What the sign-up stream does with one micro-batch of new requests."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        current = users().unionByName(new_users.read(before=batch_id))
        result = account_plan.register_users(batch, current)
        outcomes.write(result, batch_id)
        written = outcomes.read_batch(batch_id)
        new_users.write(account_plan.stored_users(written), batch_id)

    return per_batch


def start_login_stream(spark: SparkSession, source: str, users: Table,
                       outcomes: BatchTable, new_sessions: BatchTable, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Login outcomes as attempts arrive; one new session per accepted attempt.

    Session tokens are random, so each batch writes its outcomes first and
    derives the session rows from what it wrote; a replayed batch replaces
    both together.
    """
    stream = request_stream(spark, source, "login_attempts", LOGIN_ATTEMPTS,
                            max_files_per_trigger)
    handler = login_batch_handler(users, outcomes, new_sessions)
    return run(stream, handler, checkpoint, available_now)


def login_batch_handler(users: Table, outcomes: BatchTable,
                        new_sessions: BatchTable) -> Callable[[DataFrame, int], None]:
    """What the login stream does with one micro-batch of new attempts."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        outcomes.write(account_plan.open_sessions(batch, users()), batch_id)
        written = outcomes.read_batch(batch_id)
        new_sessions.write(account_plan.new_session_rows(written), batch_id)

    return per_batch


def start_logout_stream(spark: SparkSession, source: str, sessions: Table,
                        end_updates: BatchTable, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Session end times merged from logouts as they arrive.

    Each batch records the latest logout of every session it names; the
    sessions table is then read through :func:`sessions_with_logouts`, which
    takes the latest end over all batches, so a late logout with an older
    time never overrides a newer one.
    """
    stream = request_stream(spark, source, "logout_requests", LOGOUT_REQUESTS,
                            max_files_per_trigger)
    handler = logout_batch_handler(sessions, end_updates)
    return run(stream, handler, checkpoint, available_now)


def logout_batch_handler(sessions: Table,
                         end_updates: BatchTable) -> Callable[[DataFrame, int], None]:
    """What the logout stream does with one micro-batch of new logouts."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        closures = account_plan.session_closures(batch, sessions())
        end_updates.write(closures.select("session_token",
                                          F.col("session_end").alias("new_end")), batch_id)

    return per_batch


def sessions_with_logouts(sessions: DataFrame, end_updates: BatchTable) -> DataFrame:
    """The sessions table with every recorded logout merged in by token."""
    latest = (end_updates.read().groupBy("session_token")
              .agg(F.max("new_end").alias("new_end")))
    return S.close_sessions(sessions, latest)

