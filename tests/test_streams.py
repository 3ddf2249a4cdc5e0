"""Streams equal the batch pipelines across micro-batches, restarts and replays."""

from __future__ import annotations

import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from souk.plans import accounts as account_plan
from souk.plans import listings as listing_plan
from souk.plans import purchases as purchase_plan
from souk.schemas import (LISTING_OUTCOMES, LOGIN_OUTCOMES, PRODUCTS, PURCHASE_MESSAGES,
                          REGISTRATION_RESULTS, SESSIONS, USERS)
from souk.sources import catalog as catalog_store
from souk.sources.sinks import decode_events
from souk.sources.tables import TableFolder, read_table
from souk.streaming import pipelines as P
from souk.streaming.batches import BatchTable
from tests.conftest import rows_of, tables_dir

PARTS = 4


def split_requests(src_folder: str, table: str, dest: str, parts: int = PARTS) -> list[str]:
    """Write ``table`` as ``parts`` files in request-id order, plus one late repeat.

    The last file also repeats the first request, so the stream sees a
    request again in a later micro-batch.
    """
    data = pq.read_table(os.path.join(src_folder, f"{table}.parquet")).sort_by("request_id")
    size = math.ceil(data.num_rows / parts)
    chunks = [data.slice(i * size, size) for i in range(parts)]
    chunks[-1] = pa.concat_tables([chunks[-1], data.slice(0, 1)])
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(dest, f"{table}-{i:04d}.parquet")
        paths.append((path, chunk))
    return paths


def land(files, upto, start=0):
    """Make files ``start..upto`` visible to the stream, in order."""
    for i, (path, chunk) in enumerate(files[start:upto], start=start):
        pq.write_table(chunk, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="souk-stream-")


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.001")


def test_purchase_stream_matches_batch_and_survives_restart(spark, work, folder):
    t = TableFolder(spark, folder)
    source = os.path.join(work, "in")
    os.makedirs(source)
    files = split_requests(folder, "purchase_requests", source)
    messages = BatchTable(spark, os.path.join(work, "messages"), PURCHASE_MESSAGES)
    checkpoint = os.path.join(work, "checkpoint")

    def start():
        return P.start_purchase_stream(spark, source, lambda: t.sessions, lambda: t.users,
                                       lambda: t.products, messages, checkpoint,
                                       max_files_per_trigger=1)

    land(files, 2)
    start().awaitTermination()
    land(files, PARTS, start=2)
    start().awaitTermination()

    got = rows_of(decode_events(messages.read()))
    want = rows_of(purchase_plan.accepted_events(purchase_plan.process_purchases(
        t.purchase_requests, t.sessions, t.users, t.products)))
    assert got == want
    assert messages.read().count() == len(want)


def test_purchase_stream_prices_each_batch_against_current_catalog(spark, work, folder):
    t = TableFolder(spark, folder)
    source = os.path.join(work, "in")
    catalog_dir = os.path.join(work, "catalog")
    os.makedirs(source)
    os.makedirs(catalog_dir)
    pq.write_table(pq.read_table(os.path.join(folder, "products.parquet")),
                   os.path.join(catalog_dir, "base.parquet"))
    files = split_requests(folder, "purchase_requests", source, parts=2)
    messages = BatchTable(spark, os.path.join(work, "messages"), PURCHASE_MESSAGES)

    def products():
        return spark.read.schema(PRODUCTS).parquet(catalog_dir)

    def start():
        return P.start_purchase_stream(spark, source, lambda: t.sessions, lambda: t.users,
                                       products, messages, os.path.join(work, "ck"),
                                       max_files_per_trigger=1)

    land(files, 1)
    start().awaitTermination()
    first = {r.product_id for r in decode_events(messages.read()).collect()}
    repriced = sorted(first)[0]
    # a repriced copy created before every other row wins the first match;
    # the row is made up for the test
    base = pq.read_table(os.path.join(catalog_dir, "base.parquet"))
    row = {name: [None] for name in base.schema.names}
    row.update(product_id=[repriced], product_name=["made-up copy"], category=["x"],
               price=[12345.0], seller_id=[777])
    row["created_at"] = row["updated_at"] = [pa.scalar(0, pa.timestamp("us", tz="UTC")).as_py()]
    pq.write_table(pa.table(row).cast(base.schema), os.path.join(catalog_dir, "extra.parquet"))
    land(files, 2, start=1)
    start().awaitTermination()
    events = decode_events(messages.read()).where(F.col("product_id") == repriced)
    by_batch = messages.read().join(events.select("request_id"), "request_id").count()
    assert by_batch == events.count()
    later = [r for r in events.collect() if r.price == 12345.0]
    earlier = [r for r in events.collect() if r.price != 12345.0]
    assert earlier, "the first batch priced against the original catalog"
    assert all(r.seller_id == 777 for r in later)


def test_registration_stream_equals_batch_over_whole_table(spark, work, folder):
    t = TableFolder(spark, folder)
    source = os.path.join(work, "in")
    os.makedirs(source)
    files = split_requests(folder, "registration_requests", source)
    outcomes = BatchTable(spark, os.path.join(work, "outcomes"), REGISTRATION_RESULTS)
    new_users = BatchTable(spark, os.path.join(work, "users"), USERS)

    def start():
        return P.start_registration_stream(spark, source, lambda: t.users, outcomes, new_users,
                                           os.path.join(work, "ck"), max_files_per_trigger=1)

    land(files, 1)
    start().awaitTermination()
    land(files, PARTS, start=1)
    start().awaitTermination()
    cols = ["request_id", "status", "user_id", "user_login", "user_role"]
    got = rows_of(outcomes.read().select(*cols))
    want = rows_of(account_plan.register_users(t.registration_requests, t.users).select(*cols))
    assert got == want
    ok = [r for r in got if r[1] == "ok"]
    stored = new_users.read()
    assert stored.count() == len(ok)
    assert stored.select("user_id").distinct().count() == len(ok)
    assert stored.where(~F.col("user_password").startswith("sha256$")).count() == 0


def test_login_stream_opens_one_session_per_accepted_attempt(spark, work, folder):
    t = TableFolder(spark, folder)
    source = os.path.join(work, "in")
    os.makedirs(source)
    files = split_requests(folder, "login_attempts", source)
    outcomes = BatchTable(spark, os.path.join(work, "outcomes"), LOGIN_OUTCOMES)
    sessions = BatchTable(spark, os.path.join(work, "sessions"), SESSIONS)

    def start():
        return P.start_login_stream(spark, source, lambda: t.users, outcomes, sessions,
                                    os.path.join(work, "ck"), max_files_per_trigger=2)

    land(files, 2)
    start().awaitTermination()
    land(files, PARTS, start=2)
    start().awaitTermination()
    cols = ["request_id", "status", "user_id", "session_start"]
    got = outcomes.read()
    want = account_plan.open_sessions(t.login_attempts, t.users)
    assert rows_of(got.select(*cols)) == rows_of(want.select(*cols))
    ok = got.where(F.col("status") == "ok")
    opened = sessions.read()
    assert opened.count() == ok.count()
    assert opened.select("session_token").distinct().count() == ok.count()
    assert rows_of(opened.select("session_token")) == rows_of(ok.select("session_token"))


def test_logout_stream_equals_close_sessions_with_late_rows(spark, work, folder):
    t = TableFolder(spark, folder)
    source = os.path.join(work, "in")
    os.makedirs(source)
    files = split_requests(folder, "logout_requests", source)
    # the last file also carries a logout of the first file's session, older
    # than every other: a late row, made up for the test, that must not win
    path, chunk = files[-1]
    first = files[0][1].slice(0, 1)
    late = first.set_column(0, "request_id", pa.array([1], pa.int64()))
    old_time = pa.array([pa.scalar(0, pa.timestamp("us", tz="UTC")).as_py()],
                        pa.timestamp("us", tz="UTC"))
    late = late.set_column(late.schema.get_field_index("received_at"), "received_at", old_time)
    files[-1] = (path, pa.concat_tables([chunk, late.cast(chunk.schema)]))
    updates = BatchTable(spark, os.path.join(work, "ends"), P.SESSION_END_UPDATES)

    def start():
        return P.start_logout_stream(spark, source, lambda: t.sessions, updates,
                                     os.path.join(work, "ck"), max_files_per_trigger=1)

    land(files, 3)
    start().awaitTermination()
    land(files, PARTS, start=3)
    start().awaitTermination()
    everything = spark.read.parquet(*[p for p, _ in files])
    got = rows_of(P.sessions_with_logouts(t.sessions, updates))
    want = rows_of(account_plan.close_sessions(everything, t.sessions))
    assert got == want


def test_listing_stream_appends_each_accepted_listing_once(spark, work, folder):
    t = TableFolder(spark, folder)
    source = os.path.join(work, "in")
    os.makedirs(source)
    files = split_requests(folder, "product_requests", source)
    table = "stream_catalog_" + os.path.basename(work).replace("-", "_")
    catalog_store.create_or_replace(t.products, table, os.path.join(work, "catalog"))
    outcomes = BatchTable(spark, os.path.join(work, "outcomes"), LISTING_OUTCOMES)

    def start():
        return P.start_listing_stream(spark, source, lambda: t.sessions, lambda: t.users,
                                      table, outcomes, os.path.join(work, "ck"),
                                      max_files_per_trigger=1)

    land(files, 2)
    start().awaitTermination()
    land(files, PARTS, start=2)
    start().awaitTermination()
    got = rows_of(outcomes.read())
    want = rows_of(listing_plan.add_products(t.product_requests, t.sessions, t.users))
    assert got == want
    ok_ids = {r[2] for r in got if r[1] == "ok"}
    spark.catalog.refreshTable(table)
    catalog = catalog_store.scan(spark, table)
    assert catalog.count() == t.products.count() + len(ok_ids)
    added = {r.product_id for r in catalog.where(F.col("product_id").isin(list(ok_ids))).collect()}
    assert added == ok_ids


def test_replayed_batches_change_nothing(spark, work, folder):
    t = TableFolder(spark, folder)
    batch = read_table(spark, folder, "registration_requests")
    outcomes = BatchTable(spark, os.path.join(work, "outcomes"), REGISTRATION_RESULTS)
    new_users = BatchTable(spark, os.path.join(work, "users"), USERS)
    handler = P.registration_batch_handler(lambda: t.users, outcomes, new_users)
    handler(batch, 0)
    first = rows_of(new_users.read())
    handler(batch, 0)
    assert rows_of(new_users.read()) == first

    table = "replay_catalog_" + os.path.basename(work).replace("-", "_")
    catalog_store.create_or_replace(t.products, table, os.path.join(work, "catalog"))
    listed = BatchTable(spark, os.path.join(work, "listed"), LISTING_OUTCOMES)
    listing = P.listing_batch_handler(spark, lambda: t.sessions, lambda: t.users, table, listed)
    requests = read_table(spark, folder, "product_requests")
    listing(requests, 0)
    spark.catalog.refreshTable(table)
    once = catalog_store.scan(spark, table).count()
    listing(requests, 0)
    spark.catalog.refreshTable(table)
    assert catalog_store.scan(spark, table).count() == once

    messages = BatchTable(spark, os.path.join(work, "messages"), PURCHASE_MESSAGES)
    buy = P.purchase_batch_handler(lambda: t.sessions, lambda: t.users, lambda: t.products,
                                   messages)
    purchases = read_table(spark, folder, "purchase_requests")
    buy(purchases, 3)
    sent = messages.read().count()
    buy(purchases, 3)
    assert messages.read().count() == sent


def test_replayed_login_batch_keeps_its_sessions(spark, work, folder):
    t = TableFolder(spark, folder)
    outcomes = BatchTable(spark, os.path.join(work, "outcomes"), LOGIN_OUTCOMES)
    sessions = BatchTable(spark, os.path.join(work, "sessions"), SESSIONS)
    handler = P.login_batch_handler(lambda: t.users, outcomes, sessions)
    attempts = read_table(spark, folder, "login_attempts")
    handler(attempts, 5)
    first = rows_of(sessions.read())
    handler(attempts, 5)
    assert rows_of(sessions.read()) == first
    assert rows_of(outcomes.read().where(F.col("status") == "ok").select("session_token")) == \
        rows_of(sessions.read().select("session_token"))


def test_purchase_batches_priced_from_stored_lookups(spark, work, folder):
    from souk.sources import dimensions
    t = TableFolder(spark, folder)
    suffix = os.path.basename(work).replace("-", "_")
    dimensions.store_price_table(t.products, f"prices_{suffix}", os.path.join(work, "p"))
    dimensions.store_session_directory(t.sessions, t.users, f"dir_{suffix}",
                                       os.path.join(work, "d"))
    stored = BatchTable(spark, os.path.join(work, "stored"), PURCHASE_MESSAGES)
    inline = BatchTable(spark, os.path.join(work, "inline"), PURCHASE_MESSAGES)
    batch = read_table(spark, folder, "purchase_requests")
    P.purchase_batch_handler(None, None, None, stored,
                             directory=lambda: spark.table(f"dir_{suffix}"),
                             prices=lambda: spark.table(f"prices_{suffix}"))(batch, 0)
    P.purchase_batch_handler(lambda: t.sessions, lambda: t.users, lambda: t.products,
                             inline)(batch, 0)
    assert rows_of(decode_events(stored.read())) == rows_of(decode_events(inline.read()))


def test_half_written_batches_are_written_again(spark, work, folder):
    """What a lost commit leaves behind is neither read nor taken as complete."""
    t = TableFolder(spark, folder)
    tables = {name: BatchTable(spark, os.path.join(work, name), schema) for name, schema in (
        ("messages", PURCHASE_MESSAGES), ("listed", LISTING_OUTCOMES), ("timed", LISTING_OUTCOMES),
        ("signups", REGISTRATION_RESULTS), ("users", USERS), ("logins", LOGIN_OUTCOMES),
        ("sessions", SESSIONS), ("ends", P.SESSION_END_UPDATES))}
    catalog = "half_catalog_" + os.path.basename(work).replace("-", "_")
    catalog_store.create_or_replace(t.products, catalog, os.path.join(work, "catalog"))
    sessions, users, products = (lambda: t.sessions), (lambda: t.users), (lambda: t.products)
    listing = lambda out, timed: P.listing_batch_handler(spark, sessions, users, catalog, out,
                                                         at_request_time=timed)
    runs = [("purchase_requests", P.purchase_batch_handler(sessions, users, products, tables["messages"])),
            ("product_requests", listing(tables["listed"], False)),
            ("product_requests", listing(tables["timed"], True)),
            ("registration_requests", P.registration_batch_handler(users, tables["signups"], tables["users"])),
            ("login_attempts", P.login_batch_handler(users, tables["logins"], tables["sessions"])),
            ("logout_requests", P.logout_batch_handler(sessions, tables["ends"]))]
    for name, handler in runs:
        handler(read_table(spark, folder, name), 0)
    whole = {name: table.read().count() for name, table in tables.items()}
    assert all(whole.values())
    # Undo the completion marks and take away a file, as a commit cut off midway would.
    for name in tables:
        (attempt,) = os.listdir(os.path.join(work, name, "batch-0"))
        os.remove(os.path.join(work, name, "batch-0", attempt, "_SUCCESS"))
        assert tables[name].read().count() == 0
    for name, handler in runs:
        handler(read_table(spark, folder, name), 0)
    assert {name: table.read().count() for name, table in tables.items()} == whole
