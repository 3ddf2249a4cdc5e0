"""The listing pipeline against a plain-Python model on generated requests.

Tokens, bodies and prices here are generated for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from souk.plans import listings as LP
from souk.schemas import PRODUCT_REQUESTS, SESSIONS, USERS

T0 = dt.datetime(2026, 3, 1, 12, 0)
AT = dt.datetime(2026, 3, 1, 13, 0, tzinfo=dt.timezone.utc)
TOKENS = [str(uuid.UUID(int=i)) for i in range(1, 5)]
USERS_ROWS = [(1, "a", "h", "customer"), (2, "b", "h", "seller"), (3, "c", "h", "admin")]
SESSION_ROWS = [(TOKENS[0], 1, T0, None), (TOKENS[1], 2, T0, None), (TOKENS[2], 3, T0, None),
                (TOKENS[3], 9, T0, None)]
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def bodies():
    price = st.one_of(st.sampled_from([19.99, 0, -5, 1e7, 12]),
                      st.sampled_from(["12.50", "-5", "abc", "", "1e3", ".5"]), st.none())
    text = st.sampled_from(["", "Desk", " padded ", "é"])
    full = st.fixed_dictionaries({"product_name": text, "product_description": text,
                                  "category": text, "price": price})
    return st.one_of(
        full.map(json.dumps),
        full.map(lambda d: json.dumps({k: v for k, v in d.items() if k != "product_description"})),
        full.map(lambda d: json.dumps({**d, "product_description": None})),
        full.map(lambda d: json.dumps({**d, "seller_id": 1})),
        st.just("{not json"))


def model(requests):
    users = {u[0]: u for u in USERS_ROWS}
    sessions = {s[0].replace("-", ""): s for s in SESSION_ROWS}
    out = {}
    for rid, token, body in requests:
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        doc = doc if isinstance(doc, dict) else {}
        fields = [doc.get(k) for k in ("product_name", "product_description", "category")]
        price = doc.get("price")
        if isinstance(price, bool):
            price = None
        elif isinstance(price, (int, float)):
            price = float(price)
        elif isinstance(price, str) and DECIMAL.fullmatch(price):
            price = float(price)
        else:
            price = None
        key = token.replace("-", "").lower() if token else None
        if not all(isinstance(f, str) for f in fields) or price is None:
            status = "invalid_request"
        elif not token:
            status = "no_token"
        elif not re.fullmatch(r"[0-9a-f]{32}", key) or key not in sessions:
            status = "invalid_session"
        elif sessions[key][1] not in users:
            status = "user_not_found"
        elif users[sessions[key][1]][3] not in ("seller", "admin"):
            status = "forbidden_role"
        else:
            status = "ok"
        ok = status == "ok"
        out[rid] = (status, *(fields if ok else [None] * 3), price if ok else None,
                    sessions[key][1] if ok else None)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(reqs=st.lists(st.tuples(st.one_of(st.sampled_from(TOKENS), st.just(""), st.none(),
                                         st.sampled_from(TOKENS).map(str.upper)), bodies()),
                     min_size=1, max_size=20))
def test_listings_match_the_model(spark, reqs):
    requests = [(i, tok, body) for i, (tok, body) in enumerate(reqs)]
    df = spark.createDataFrame([(r, t, b, AT) for r, t, b in requests], PRODUCT_REQUESTS)
    out = LP.add_products(df, spark.createDataFrame(SESSION_ROWS, SESSIONS),
                          spark.createDataFrame(USERS_ROWS, USERS))
    got = {r.request_id: (r.status, r.product_name, r.product_description, r.category,
                          r.price, r.seller_id) for r in out.collect()}
    assert got == model(requests)
    ids = [r.product_id for r in out.collect() if r.status == "ok"]
    assert len(set(ids)) == len(ids)
