"""The sign-up pipeline against a plain-Python model on generated requests.

Logins, passwords and roles here are generated for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from souk.plans import accounts as AP
from souk.schemas import REGISTRATION_REQUESTS, USERS

AT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
STORED = [(4, "taken", "h", "customer"), (10, "Other", "h", "seller")]


def bodies():
    login = st.sampled_from(["taken", "new", "New", "new ", "other", "x" * 256, "é" * 255, ""])
    role = st.sampled_from(["customer", "seller", "admin", "guest", "Customer", ""])
    good = st.tuples(login, role).map(
        lambda lr: json.dumps({"user_login": lr[0], "user_password": "pw", "user_role": lr[1]}))
    return st.one_of(
        good, good, good,
        login.map(lambda x: json.dumps({"user_login": x, "user_password": 7,
                                        "user_role": "seller"})),
        st.just('{"user_login": null, "user_password": "pw", "user_role": "seller"}'),
        st.just('{"user_login": "new", '))


def model(requests):
    stored = {u[1] for u in STORED}
    top = max(u[0] for u in STORED)
    claimed = set()
    out = {}
    rank = 0
    for rid, body in sorted(requests):
        if rid in out:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        doc = doc if isinstance(doc, dict) else {}
        login, pw, role = (doc.get(k) for k in ("user_login", "user_password", "user_role"))
        login = login if isinstance(login, str) else None
        role = role if isinstance(role, str) else None
        if login is None or not isinstance(pw, str) or role not in ("admin", "seller", "customer"):
            status = "invalid_request"
        elif role == "admin":
            status = "role_not_allowed"
        elif len(login) > 255:
            status = "value_too_long"
        elif login in stored or login in claimed:
            status = "duplicate_login"
        else:
            status = "ok"
            claimed.add(login)
        user_id = None
        if status == "ok":
            rank += 1
            user_id = top + rank
        out[rid] = (status, user_id, login, role)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(reqs=st.lists(st.tuples(st.integers(1, 60), bodies()), min_size=1, max_size=25,
                     unique_by=lambda r: r[0]))
def test_signups_match_the_model(spark, reqs):
    requests = list(reqs) + list(reqs[:2])  # retried copies
    df = spark.createDataFrame([(r, b, AT) for r, b in requests], REGISTRATION_REQUESTS)
    out = AP.register_users(df, spark.createDataFrame(STORED, USERS))
    got = {r.request_id: (r.status, r.user_id, r.user_login, r.user_role) for r in out.collect()}
    assert got == model(requests)
