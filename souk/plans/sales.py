"""Sales read back from the purchases topic, and reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import payload as J
from souk.functions import tokens
from souk.functions.clock import utc_wall_time
from souk.operators.skew import left_lookup, shuffled_key

SALE_COLUMNS = ["sell_id", "customer_id", "product_id", "price", "seller_id", "published_at"]


def consume_purchases(messages: DataFrame) -> DataFrame:
    """One row per sale of the topic, however often it was delivered.

    A message counts when its value is UTF-8 text of one JSON object with
    integer ``customer_id`` and ``seller_id``, a number ``price``, a string
    ``product_id`` and a UUID ``sell_id`` in any form; others are skipped.  Of
    the copies of a sale the one with the lowest offset counts.
    """
    doc = F.col("_doc")
    fields = {"sell_id": J.string_value(doc, "sell_id"),
              "customer_id": J.integer_value(doc, "customer_id"),
              "product_id": J.string_value(doc, "product_id"),
              "price": J.number_value(doc, "price"),
              "seller_id": J.integer_value(doc, "seller_id")}
    text = F.try_validate_utf8(F.col("value").cast("string"))
    valid = (J.with_values(messages, text, fields).drop("value")
             .withColumn("sell_id", tokens.canonical(F.col("sell_id"))).dropna(subset=list(fields)))
    first = F.min(F.struct("message_offset", *SALE_COLUMNS[1:])).alias("_first")
    return (valid.groupBy("sell_id").agg(first)
            .select("sell_id", *[F.col(f"_first.{c}").alias(c) for c in SALE_COLUMNS[1:]]))


def seller_report(sales: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """What each seller lists and sold, to how many buyers and for how much."""
    listed = products.groupBy("seller_id").agg(F.countDistinct("product_id").alias("products_listed"))
    sold = sales.groupBy("seller_id").agg(
        F.countDistinct("product_id").alias("products_sold"), F.count("*").alias("sales"),
        F.countDistinct("customer_id").alias("buyers"), F.sum("price").alias("revenue"))
    logins = users.select(F.col("user_id").alias("seller_id"), F.col("user_login").alias("seller_login"))
    counts = ["products_listed", "products_sold", "sales", "buyers"]
    return (listed.join(sold, "seller_id", "full").join(logins, "seller_id", "left")
            .select("seller_id", "seller_login", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def daily_activity(visits: DataFrame, sessions: DataFrame, sales: DataFrame) -> DataFrame:
    """Visits, logins and sales per UTC day, and the visitors who bought.

    All three are first added up per day and user, so a user is counted once
    a day in each role and a very active one costs no more than others.
    """
    def events(rows, user, day, visit=0, login=0, sale=0, price=None):
        return rows.select(day.cast("date").alias("day"), F.col(user).alias("user_id"),
                           F.lit(visit).alias("visits"), F.lit(login).alias("logins"),
                           F.lit(sale).alias("sales"),
                           (F.lit(0.0) if price is None else F.col(price)).alias("revenue"))

    sold_at = utc_wall_time(sales.sparkSession, F.col("published_at"))
    per_user = (events(visits, "user_id", F.col("visit_time"), visit=1)
                .union(events(sessions, "user_id", F.col("session_start"), login=1))
                .union(events(sales, "customer_id", sold_at, sale=1, price="price"))
                .where("day IS NOT NULL").groupBy("day", "user_id")
                .agg(*[F.sum(c).alias(c) for c in ("visits", "logins", "sales", "revenue")]))
    visited, logged_in, bought = (F.col(c) > 0 for c in ("visits", "logins", "sales"))
    return per_user.groupBy("day").agg(
        F.sum("visits").alias("visits"), F.count_if(visited).alias("visitors"),
        F.sum("logins").alias("logins"), F.count_if(logged_in).alias("logged_in_users"),
        F.sum("sales").alias("sales"), F.count_if(bought).alias("buyers"),
        F.count_if(visited & bought).alias("visitors_who_bought"), F.sum("revenue").alias("revenue"))


def bought_together(sales: DataFrame, top: int = 10) -> DataFrame:
    """For each product the ``top`` others that most of its buyers also bought.

    Each pair of products is counted once, in one order, with a partial count
    in every task; a busy buyer's products can be split over several tasks.
    """
    owned = sales.select(F.col("customer_id").cast("string").alias("buyer"), "product_id").distinct()
    owned = owned.select(shuffled_key(F.col("buyer")).alias("buyer"), "product_id")
    other = owned.withColumnRenamed("product_id", "other_product_id")
    pairs = (owned.join(other, "buyer").where("product_id < other_product_id")
             .groupBy("product_id", "other_product_id").agg(F.count("*").alias("shared_buyers")))
    both = pairs.union(pairs.select("other_product_id", "product_id", "shared_buyers"))
    order = Window.partitionBy("product_id").orderBy(F.desc("shared_buyers"), "other_product_id")
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("product_id", "rank", "other_product_id", "shared_buyers"))


def buyer_retention(sales: DataFrame) -> DataFrame:
    """Who of the customers that first bought in a week bought again in later ones.

    Sales are added up per customer and week first, so a busy customer costs
    one row a week.  Weeks start on Monday in UTC.
    """
    week = F.date_trunc("week", utc_wall_time(sales.sparkSession, F.col("published_at"))).cast("date")
    weekly = (sales.groupBy("customer_id", week.alias("week"))
              .agg(F.count("*").alias("sales"), F.sum("price").alias("revenue"))
              .withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id"))))
    later = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    # All of a cohort buy in its own week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("buyers")))
    return (weekly.groupBy("cohort_week", later)
            .agg(F.count("*").alias("buyers"), F.sum("sales").alias("sales"),
                 F.sum("revenue").alias("revenue"))
            .select("cohort_week", "weeks_later",
                    size.over(Window.partitionBy("cohort_week")).alias("cohort_size"),
                    "buyers", "sales", "revenue"))


def audit_sales(sales: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale with the first purchase rule that it breaks, or ``ok``.

    The catalog row that sets the price is the product's earliest, so it is
    also the earliest of those that existed at the time of the sale, if any did.
    """
    earliest = F.min(F.struct("created_at", "seller_id", "price")).alias("_listed")
    listed = (products.groupBy(F.col("product_id").alias("_product")).agg(earliest))
    buyers = users.select(F.col("user_id").alias("_buyer"), F.col("user_role").alias("_role"))
    known = left_lookup(sales, listed, "product_id", "_product")
    known = known.join(buyers, F.col("customer_id") == F.col("_buyer"), "left")
    in_time = F.col("_listed.created_at") <= F.col("published_at")
    found = known.select("*", F.when(in_time, F.col("_listed.price")).alias("catalog_price"),
                         F.when(in_time, F.col("_listed.seller_id")).alias("catalog_seller_id"))
    finding = (F.when(F.col("_buyer").isNull(), "user_not_found")
               .when(F.col("_role") != "customer", "forbidden_role")
               .when(F.col("catalog_seller_id").isNull(), "product_not_found")
               .when(F.col("seller_id") != F.col("catalog_seller_id"), "wrong_seller")
               .when(F.col("price") != F.col("catalog_price"), "wrong_price")
               .otherwise("ok"))
    return found.select("sell_id", finding.alias("finding"), "catalog_price", "catalog_seller_id")
