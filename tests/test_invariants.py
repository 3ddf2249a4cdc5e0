"""Invariants over the sample tables: one outcome per request, unique ids,
answers that do not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from souk.plans import accounts as AP
from souk.plans import listings as LP
from souk.plans import purchases as PP
from souk.sources.tables import TableFolder
from tests.conftest import rows_of, tables_dir


@pytest.fixture(scope="module")
def tables(spark):
    return TableFolder(spark, tables_dir("odd"))


def _distinct_ids(df):
    return df.select("request_id").distinct().count()


def test_one_outcome_per_distinct_request(tables):
    t = tables
    cases = [
        (PP.process_purchases(t.purchase_requests, t.sessions, t.users, t.products),
         t.purchase_requests),
        (LP.add_products(t.product_requests, t.sessions, t.users), t.product_requests),
        (AP.register_users(t.registration_requests, t.users), t.registration_requests),
        (AP.open_sessions(t.login_attempts, t.users), t.login_attempts),
        (AP.logout_outcomes(t.logout_requests, t.sessions), t.logout_requests),
    ]
    for outcomes, requests in cases:
        n = outcomes.count()
        assert n == _distinct_ids(outcomes) == _distinct_ids(requests)


def test_new_ids_are_unique_and_new(tables):
    t = tables
    sales = PP.process_purchases(t.purchase_requests, t.sessions, t.users, t.products)
    ok = sales.where(F.col("status") == "ok")
    assert ok.select("sell_id").distinct().count() == ok.count()
    listed = LP.add_products(t.product_requests, t.sessions, t.users).where(
        F.col("status") == "ok")
    assert listed.select("product_id").distinct().count() == listed.count()
    assert listed.join(t.products, "product_id", "left_semi").count() == 0
    regs = AP.register_users(t.registration_requests, t.users).where(F.col("status") == "ok")
    assert regs.select("user_login").distinct().count() == regs.count()
    assert regs.join(t.users, "user_login", "left_semi").count() == 0
    assert regs.join(t.users, "user_id", "left_semi").count() == 0


def test_answers_do_not_depend_on_session_time_zone(spark, tables):
    t = tables

    def run():
        return (rows_of(PP.process_purchases(t.purchase_requests, t.sessions, t.users,
                                             t.products, at_request_time=True)),
                rows_of(AP.close_sessions(t.logout_requests, t.sessions)),
                rows_of(AP.resolve_sessions_at_request_time(t.purchase_requests, t.sessions)))

    before = spark.conf.get("spark.sql.session.timeZone")
    utc = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == utc


def test_new_user_ids_have_no_gap_on_the_larger_sample(spark):
    t = TableFolder(spark, tables_dir("sf0.1"))
    top = t.users.agg(F.max("user_id")).first()[0]
    ok = AP.register_users(t.registration_requests, t.users).where("status = 'ok'")
    n, distinct, low, high = ok.agg(F.count("*"), F.countDistinct("user_id"), F.min("user_id"),
                                    F.max("user_id")).first()
    assert (distinct, low, high) == (n, top + 1, top + n)
