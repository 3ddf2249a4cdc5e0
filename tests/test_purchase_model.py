"""The purchase pipeline against a plain-Python model on generated tables.

Everything here is generated for the test: tokens, bodies and catalog rows.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from souk.plans import purchases as PP
from souk.schemas import PRODUCTS, PURCHASE_REQUESTS, SESSIONS, USERS

T0 = dt.datetime(2026, 3, 1, 12, 0)
AT = dt.datetime(2026, 3, 1, 13, 0, tzinfo=dt.timezone.utc)
TOKENS = [str(uuid.UUID(int=i)) for i in range(1, 5)]
USERS_ROWS = [(1, "a", "h", "customer"), (2, "b", "h", "seller"), (3, "c", "h", "admin")]
SESSION_ROWS = [(TOKENS[0], 1, T0, None), (TOKENS[1], 2, T0, None), (TOKENS[2], 3, T0, None),
                (TOKENS[3], 9, T0, None)]
PRODUCT_IDS = ["p1", "p2", "P1", " p1"]


def token_shapes():
    known = st.sampled_from(TOKENS)
    return st.one_of(
        known, known.map(str.upper), known.map(lambda t: t.replace("-", "")),
        known.map(lambda t: t[:10]), st.just(""), st.none(), st.just("xyz"),
        st.just(str(uuid.UUID(int=99))))


def body_shapes():
    pid = st.sampled_from(PRODUCT_IDS + ["nope"])
    return st.one_of(
        pid.map(lambda p: json.dumps({"product_id": p})),
        pid.map(lambda p: json.dumps({"product_id": p, "quantity": 2})),
        st.just('{"product_id": 5}'), st.just('{"product_id": null}'),
        pid.map(lambda p: json.dumps({"productId": p})), st.just(""),
        pid.map(lambda p: json.dumps({"product_id": p})[:-1]), st.just("[1, 2]"))


def catalog_rows():
    row = st.tuples(st.sampled_from(["p1", "p2"]), st.integers(0, 2), st.integers(1, 3),
                    st.sampled_from([1.5, 2.5, 9.0]))
    return st.lists(row, min_size=0, max_size=6)


def model(requests, products):
    users = {u[0]: u for u in USERS_ROWS}
    sessions = {s[0].replace("-", ""): s for s in SESSION_ROWS}
    best = {}
    for pid, day, seller, price in products:
        key = (T0 + dt.timedelta(days=day), seller, price)
        if pid not in best or key < best[pid]:
            best[pid] = key
    out = {}
    for rid, token, body in requests:
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        pid = doc.get("product_id") if isinstance(doc, dict) else None
        pid = pid if isinstance(pid, str) else None
        key = token.replace("-", "").lower() if token else None
        if pid is None:
            status = "invalid_request"
        elif not token:
            status = "no_token"
        elif not re.fullmatch(r"[0-9a-f]{32}", key) or key not in sessions:
            status = "invalid_session"
        elif sessions[key][1] not in users:
            status = "user_not_found"
        elif users[sessions[key][1]][3] != "customer":
            status = "forbidden_role"
        elif pid not in best:
            status = "product_not_found"
        else:
            status = "ok"
        price = best[pid][2] if status == "ok" else None
        seller = best[pid][1] if status == "ok" else None
        out[rid] = (status, pid, price, seller)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(reqs=st.lists(st.tuples(token_shapes(), body_shapes()), min_size=1, max_size=25),
       products=catalog_rows())
def test_purchases_match_the_model(spark, reqs, products):
    requests = [(i, tok, body) for i, (tok, body) in enumerate(reqs)]
    requests += requests[:3]  # retried copies
    req_df = spark.createDataFrame([(r, t, b, AT) for r, t, b in requests], PURCHASE_REQUESTS)
    prod_df = spark.createDataFrame(
        [(pid, "n", None, "c", price, seller, T0 + dt.timedelta(days=day),
          T0 + dt.timedelta(days=day)) for pid, day, seller, price in products], PRODUCTS)
    out = PP.process_purchases(req_df, spark.createDataFrame(SESSION_ROWS, SESSIONS),
                               spark.createDataFrame(USERS_ROWS, USERS), prod_df)
    got = {r.request_id: (r.status, r.product_id, r.price, r.seller_id) for r in out.collect()}
    assert got == model(requests, products)
