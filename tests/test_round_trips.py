"""Jobs whose result no SQL can state exactly (random tokens, the run's
clock, JSON text), checked by round trips and brute-force comparisons."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest

from souk.jobs import accounts, catalog, purchases, streams
from souk.plans import reference_sql
from tests.conftest import duck_rows, duck_views, rows_of, tables_dir

SCALE = "sf0.01"
CATALOG_SQL = ("SELECT product_id, product_name, product_description, category, price, "
               "seller_id, created_at, updated_at FROM products")


@pytest.fixture(scope="module")
def folder():
    return tables_dir(SCALE)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_views(folder)


def _ms(t: dt.datetime) -> str:
    t = t.astimezone(dt.timezone.utc)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def _expected_objects(duck):
    cols = ["product_id", "product_name", "product_description", "category", "price",
            "seller_id", "created_at", "updated_at"]
    out = []
    for row in duck.execute(CATALOG_SQL).fetchall():
        obj = {}
        for c, v in zip(cols, row):
            if v is None:
                continue
            obj[c] = _ms(v) if isinstance(v, dt.datetime) else v
        out.append(obj)
    return sorted(out, key=lambda o: json.dumps(o, sort_keys=True))


@pytest.mark.parametrize("job", [catalog.list_products_job, catalog.catalog_json_export_job])
def test_catalog_json_parses_back_to_the_catalog(spark, folder, duck, job):
    lines = [r.json for r in job(spark, folder).collect()]
    objects = [json.loads(line) for line in lines]
    keys = ["product_id", "product_name", "product_description", "category", "price",
            "seller_id", "created_at", "updated_at"]
    for obj in objects:
        assert list(obj) == [k for k in keys if k in obj]
    got = sorted(objects, key=lambda o: json.dumps(o, sort_keys=True))
    assert got == _expected_objects(duck)


def _events(duck):
    rows = duck_rows(duck, reference_sql("accepted_events"))
    return {r[0]: dict(zip(["customer_id", "product_id", "sell_id", "price", "seller_id"],
                           r[1:])) for r in rows}


@pytest.mark.parametrize("job", [purchases.purchase_json_encode_job,
                                 purchases.publish_purchase_events_job])
def test_messages_decode_to_the_events(spark, folder, duck, job):
    want = _events(duck)
    got = {}
    for r in job(spark, folder).collect():
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert list(obj) == ["customer_id", "product_id", "sell_id", "price", "seller_id"]
        got[r.request_id] = obj
    assert got == want


def test_sink_holds_one_message_per_accepted_purchase(spark, folder, duck):
    values = sorted(json.loads(bytes(r.value).decode("utf-8"))["sell_id"]
                    for r in purchases.purchase_event_sink_job(spark, folder).collect())
    assert values == sorted(e["sell_id"] for e in _events(duck).values())


LOGIN_SQL = """
WITH req AS (
  SELECT request_id, TRY_CAST(any_value(payload) AS JSON) AS doc,
         any_value(password_ok) AS password_ok, any_value(received_at) AS received_at
  FROM login_attempts GROUP BY request_id
),
f AS (
  SELECT request_id, password_ok, timezone('UTC', received_at) AS t,
         CASE WHEN json_type(doc, '$.user_login') = 'VARCHAR'
              THEN json_extract_string(doc, '$.user_login') END AS user_login,
         coalesce(json_type(doc, '$.user_password') = 'VARCHAR', false) AS has_password
  FROM req
),
logins AS (SELECT user_login, min(user_id) AS user_id FROM users GROUP BY user_login),
s AS (
  SELECT f.request_id, l.user_id, f.t,
         CASE WHEN f.user_login IS NULL OR NOT f.has_password THEN 'invalid_request'
              WHEN l.user_id IS NULL OR NOT coalesce(f.password_ok, false)
                THEN 'invalid_credentials' ELSE 'ok' END AS status
  FROM f LEFT JOIN logins l ON f.user_login = l.user_login
)
SELECT request_id, status, CASE WHEN status = 'ok' THEN user_id END,
       CASE WHEN status = 'ok' THEN t END
FROM s
"""


def _check_tokens(tokens, existing):
    assert len(set(tokens)) == len(tokens)
    assert not set(tokens) & existing
    for tok in tokens:
        assert uuid.UUID(tok).version == 4 and tok == str(uuid.UUID(tok))


@pytest.mark.parametrize("job", [accounts.open_sessions_job, streams.login_stream_job])
def test_logins_match_brute_force_and_tokens_are_fresh(spark, folder, duck, job):
    out = job(spark, folder)
    got = rows_of(out.select("request_id", "status", "user_id", "session_start"))
    assert got == duck_rows(duck, LOGIN_SQL)
    existing = {r[0] for r in duck.execute("SELECT session_token FROM sessions").fetchall()}
    _check_tokens([r.session_token for r in out.where("status = 'ok'").collect()], existing)
    assert out.where("status <> 'ok' AND session_token IS NOT NULL").count() == 0


def test_new_sessions_are_the_accepted_logins(spark, folder, duck):
    opened = accounts.session_open_job(spark, folder)
    ok = [r for r in duck_rows(duck, LOGIN_SQL) if r[1] == "ok"]
    got = rows_of(opened.select("request_id", "user_id", "session_start", "session_end"))
    assert got == sorted((r[0], r[2], r[3], None) for r in ok)
    table = accounts.account_table_append_job(spark, folder)
    stored = duck_rows(duck, "SELECT * FROM sessions")
    existing = spark.createDataFrame([(r[0],) for r in stored], "session_token string")
    added = table.join(existing, "session_token", "left_anti")
    assert table.count() == len(stored) + len(ok)
    assert rows_of(table.join(existing, "session_token", "left_semi")) == stored
    assert rows_of(added.select("user_id", "session_start", "session_end")) == \
        sorted((r[2], r[3], None) for r in ok)


def _single_instant(rows, at_least):
    stamps = {(r.created_at, r.updated_at) for r in rows}
    assert len(stamps) == 1
    created, updated = stamps.pop()
    assert created == updated and created >= at_least


@pytest.mark.parametrize("job", [catalog.audit_timestamps_job, catalog.init_catalog_job])
def test_stamped_catalog_keeps_the_fields_and_one_instant(spark, folder, duck, job):
    before = dt.datetime.now().replace(microsecond=0) - dt.timedelta(seconds=1)
    rows = job(spark, folder).collect()
    _single_instant(rows, before)
    fields = ["product_id", "product_name", "product_description", "category", "price",
              "seller_id"]
    got = sorted((tuple(getattr(r, f) for f in fields) for r in rows), key=str)
    want = sorted(duck.execute(f"SELECT {', '.join(fields)} FROM products").fetchall(), key=str)
    assert got == want
