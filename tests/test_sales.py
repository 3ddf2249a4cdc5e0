"""Sales read from the purchases topic, against plain Python on the sample tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from souk.jobs import reports
from souk.sources.tables import TableFolder
from tests.conftest import tables_dir


def consumed(messages) -> dict:
    """The sales of the topic, by sell_id, in plain Python."""
    sales = {}
    for m in sorted(messages, key=lambda m: m.message_offset):
        try:
            d = json.loads(bytes(m.value).decode("utf-8"))
        except (TypeError, ValueError):
            continue
        if not isinstance(d, dict):
            continue
        key = d.get("sell_id")
        key = key.replace("-", "").lower() if isinstance(key, str) else ""
        if (re.fullmatch("[0-9a-f]{32}", key) and type(d.get("customer_id")) is int
                and type(d.get("seller_id")) is int and type(d.get("price")) in (int, float)
                and isinstance(d.get("product_id"), str)):
            sales.setdefault(key, (d["customer_id"], d["product_id"], float(d["price"]),
                                   d["seller_id"], m.published_at))
    return sales


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(spark, request):
    folder = tables_dir(request.param)
    t = TableFolder(spark, folder)
    return folder, t, consumed(t.purchase_messages.collect())


def test_each_sale_is_consumed_once(spark, sample):
    folder, _, sales = sample
    got = {r.sell_id.replace("-", ""): tuple(r)[1:]
           for r in reports.purchase_topic_consume_job(spark, folder).collect()}
    assert sales and got == sales


def test_seller_report(spark, sample):
    folder, t, sales = sample
    logins = {u.user_id: u.user_login for u in t.users.collect()}
    listed, sold = defaultdict(set), defaultdict(list)
    for p in t.products.select("seller_id", "product_id").collect():
        listed[p.seller_id].add(p.product_id)
    for s in sales.values():
        sold[s[3]].append(s)
    got = {r.seller_id: r for r in reports.seller_sales_report_job(spark, folder).collect()}
    assert set(got) == set(listed) | set(sold)
    for seller, r in got.items():
        own = sold[seller]
        assert (r.seller_login, r.products_listed, r.products_sold, r.sales, r.buyers) == (
            logins.get(seller), len(listed[seller]), len({s[1] for s in own}), len(own),
            len({s[0] for s in own}))
        assert r.revenue == pytest.approx(sum(s[2] for s in own))


def test_daily_activity(spark, sample):
    folder, t, sales = sample
    visits, logins, sold = defaultdict(list), defaultdict(list), defaultdict(list)
    for v in t.visits.where("visit_time IS NOT NULL").collect():
        visits[v.visit_time.date()].append(v.user_id)
    for s in t.sessions.where("session_start IS NOT NULL").collect():
        logins[s.session_start.date()].append(s.user_id)
    for s in sales.values():
        sold[s[4].astimezone(dt.timezone.utc).date()].append(s)
    got = {r.day: r for r in reports.daily_activity_report_job(spark, folder).collect()}
    assert set(got) == set(visits) | set(logins) | set(sold)
    for day, r in got.items():
        buyers = {s[0] for s in sold[day]}
        assert tuple(r)[1:8] == (
            len(visits[day]), len(set(visits[day])), len(logins[day]), len(set(logins[day])),
            len(sold[day]), len(buyers), len(buyers & set(visits[day])))
        assert r.revenue == pytest.approx(sum(s[2] for s in sold[day]))


def test_products_bought_together(spark, sample):
    folder, _, sales = sample
    owned, shared = defaultdict(set), defaultdict(Counter)
    for s in sales.values():
        owned[s[0]].add(s[1])
    for products in owned.values():
        for a, b in combinations(sorted(products), 2):
            shared[a][b] += 1
            shared[b][a] += 1
    want = {(p, i, o, n) for p, others in shared.items() for i, (o, n) in enumerate(
        sorted(others.items(), key=lambda x: (-x[1], x[0]))[:10], 1)}
    assert {tuple(r) for r in reports.products_bought_together_job(spark, folder).collect()} == want


def test_buyer_retention(spark, sample):
    folder, _, sales = sample
    weeks = defaultdict(lambda: defaultdict(list))
    for s in sales.values():
        day = s[4].astimezone(dt.timezone.utc).date()
        weeks[s[0]][day - dt.timedelta(days=day.weekday())].append(s[2])
    want, size = defaultdict(lambda: [0, 0, 0.0]), Counter(min(w) for w in weeks.values())
    for bought in weeks.values():
        for week, prices in bought.items():
            row = want[min(bought), (week - min(bought)).days // 7]
            row[0], row[1], row[2] = row[0] + 1, row[1] + len(prices), row[2] + sum(prices)
    got = {(r.cohort_week, r.weeks_later): r for r in reports.buyer_retention_job(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (buyers, count, revenue) in want.items():
        assert tuple(got[key])[2:5] == (size[key[0]], buyers, count)
        assert got[key].revenue == pytest.approx(revenue)


def test_purchase_event_audit(spark, sample):
    folder, t, sales = sample
    roles = {u.user_id: u.user_role for u in t.users.collect()}
    listed = defaultdict(list)
    for p in t.products.select("product_id", "created_at", "seller_id", "price").collect():
        listed[p.product_id].append(tuple(p)[1:])

    def finding(customer, product, price, seller, at):
        row = min((r for r in listed[product] if r[0] <= at), default=(None, None, None))
        broken = [(customer not in roles, "user_not_found"),
                  (roles.get(customer) != "customer", "forbidden_role"),
                  (row[0] is None, "product_not_found"), (seller != row[1], "wrong_seller"),
                  (price != row[2], "wrong_price"), (True, "ok")]
        return next(name for is_so, name in broken if is_so), row[2], row[1]

    got = {r.sell_id.replace("-", ""): tuple(r)[1:]
           for r in reports.purchase_event_audit_job(spark, folder).collect()}
    assert got == {key: finding(*s) for key, s in sales.items()}
