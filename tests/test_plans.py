"""Physical plan checks: pruning, no Python in the hot path, no cartesian joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from souk.plans import accounts as AP
from souk.plans import listings as LP
from souk.plans import purchases as PP
from souk.plans.sales import consume_purchases
from souk.sources.tables import TableFolder
from tests.conftest import rows_of, tables_dir


def formatted(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return TableFolder(spark, tables_dir("sf0.001"))


def plans(t):
    return {
        "purchases": PP.process_purchases(t.purchase_requests, t.sessions, t.users, t.products),
        "listings": LP.add_products(t.product_requests, t.sessions, t.users),
        "roles": AP.resolve_roles(t.purchase_requests, t.sessions, t.users),
        "logouts": AP.close_sessions(t.logout_requests, t.sessions),
    }


def test_no_python_udf_cartesian_or_global_window(tables):
    for name, df in plans(tables).items():
        text = formatted(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                       "BroadcastNestedLoopJoin"):
            assert banned not in text, (name, banned)
        assert "SinglePartition" not in text, name


def test_bodies_are_parsed_once_and_never_in_a_filter(tables):
    t = tables
    wanted = {
        "sales": consume_purchases(t.purchase_messages),
        "unique logins": AP.unique_logins(t.registration_requests, t.users),
        "role filter": AP.role_filter(t.registration_requests),
        "prices": PP.price_lookup(t.purchase_requests, t.products),
        "unknown products": PP.unknown_products(t.purchase_requests, t.products),
    }
    for name, df in wanted.items():
        lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        parsing = [line for line in lines if "parse_json" in line.lower() or "parsejson" in line.lower()]
        assert parsing and not any(line.lstrip(" :+-").startswith("Filter") for line in parsing), name
        # The sign-ups are read twice: once for the first claims, once for the answers.
        assert len(parsing) <= (2 if name == "unique logins" else 1), (name, parsing)


def test_request_scan_reads_only_needed_columns(spark, tables):
    df = PP.process_purchases(tables.purchase_requests, tables.sessions, tables.users,
                              tables.products)
    text = formatted(df)
    assert "struct<request_id:bigint,session_token:string,payload:string>" in text
    users = [line for line in text.splitlines() if "users.parquet" in line]
    assert users
    assert "user_password" not in text


def test_results_do_not_depend_on_partition_count(spark, tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(PP.process_purchases(tables.purchase_requests, tables.sessions,
                                           tables.users, tables.products))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(PP.process_purchases(tables.purchase_requests.repartition(7),
                                            tables.sessions, tables.users, tables.products))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_a_hot_product_is_split_over_tasks(spark, tables):
    """A third of the requests ask for one product; the joins must not gather them."""
    # Made-up requests: every third one is for the same product.
    hot = tables.products.select("product_id").first()[0]
    requests = spark.range(0, 60_000, 1, 8).select(
        F.col("id").alias("request_id"), F.lit(None).cast("string").alias("session_token"),
        F.concat(F.lit('{"product_id":"'), F.when(F.col("id") % 3 == 0, F.lit(hot))
                 .otherwise(F.concat(F.lit("p-"), F.col("id"))), F.lit('"}')).alias("payload"),
        F.current_timestamp().alias("received_at"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        priced = PP.price_lookup(requests, tables.products)
        found = [r for r in priced.collect() if r.product_id == hot]
        assert len(found) == 20_000 and found[0].price is not None
        assert "skew=true" in formatted(priced)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_price_lookups_read_four_catalog_columns(tables):
    for df in (PP.process_purchases(tables.purchase_requests, tables.sessions, tables.users,
                                    tables.products),
               PP.price_lookup(tables.purchase_requests, tables.products)):
        text = formatted(df)
        assert "struct<product_id:string,price:double,seller_id:bigint,created_at:timestamp>" in text


def test_stored_lookups_give_the_same_answer(spark, tables, tmp_path):
    from souk.sources import dimensions
    suffix = tmp_path.name.replace("-", "_")
    prices, directory = f"prices_{suffix}", f"directory_{suffix}"
    dimensions.store_price_table(tables.products, prices, str(tmp_path / "p"))
    dimensions.store_session_directory(tables.sessions, tables.users, directory, str(tmp_path / "d"))
    stored = PP.process_purchases(tables.purchase_requests, None, None, None,
                                  directory=spark.table(directory), prices=spark.table(prices))
    inline = PP.process_purchases(tables.purchase_requests, tables.sessions, tables.users,
                                  tables.products)
    assert rows_of(stored) == rows_of(inline)


def test_listings_with_a_stored_directory_give_the_same_answer(spark, tables, tmp_path):
    from souk.plans import listings as LP2
    from souk.sources import dimensions
    name = f"directory_{tmp_path.name.replace('-', '_')}"
    dimensions.store_session_directory(tables.sessions, tables.users, name,
                                       str(tmp_path / "d"))
    stored = LP2.add_products(tables.product_requests, None, None,
                              directory=spark.table(name))
    inline = LP2.add_products(tables.product_requests, tables.sessions, tables.users)
    assert rows_of(stored) == rows_of(inline)
