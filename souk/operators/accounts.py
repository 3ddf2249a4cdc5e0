"""Account rules: unique logins, serial ids, starter users, foreign keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import ids
from souk.operators.skew import left_lookup

# Roles that may sign themselves up; admin accounts are made by operators.
SELF_SERVICE_ROLES = ("seller", "customer")
# Login of the account whose presence means the starter users were seeded.
SEED_MARKER_LOGIN = "admin"

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def max_user_id(users: DataFrame) -> int:
    """The largest stored ``user_id`` (0 for an empty table): one scalar."""
    value = users.agg(F.max("user_id")).first()[0]
    return int(value or 0)


def assign_serial_ids(rows: DataFrame, order_col: str, start_after: int,
                      id_col: str = "user_id", partitions: int | None = None) -> DataFrame:
    """Number ``rows`` by ``order_col``: ``start_after + 1``, ``+ 2``, ... with no gap.

    A global ``row_number`` would pull every row into one task.  Instead the
    rows are range-partitioned on ``order_col`` and sorted within each range;
    each row's position inside its range comes from
    ``monotonically_increasing_id``, and each range's offset is the running
    count of the ranges before it.  The ranges are stored before they are
    counted: planned twice, they would be sampled and cut twice, and counts
    would not fit the rows.  The count table has one row per range, so its
    size is bounded by the partition count and it is broadcast.
    ``order_col`` must be unique.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (rows.repartitionByRange(n, F.col(order_col))
              .sortWithinPartitions(order_col)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_range", F.shiftright(F.col("_mid"), _POSITION_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1))
              .checkpoint())
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # one row per range: an ordered window over it stays tiny
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_range")
    return (numbered
            .withColumn(id_col, (F.lit(start_after) + F.col("_offset") + F.col("_pos") + 1)
                        .cast("bigint"))
            .drop("_mid", "_range", "_pos", "_offset"))


def first_claims(requests: DataFrame, users: DataFrame, candidate: Column,
                 login_col: str = "user_login") -> DataFrame:
    """Mark which sign-up candidates may take their login.

    Adds ``login_taken`` to every row: the login is already stored, or a
    candidate (a row where ``candidate`` holds) with a lower ``request_id``
    asks for it.  Rows that are not candidates claim nothing.  The earliest
    candidate per login is a hash aggregate (``min``), so a login requested
    many times is reduced map-side; it is merged with the stored logins into
    one row per login, and the requests are joined to that once, so that a hot
    login can be split over several tasks (see :mod:`souk.operators.skew`).
    """
    first = (requests.where(candidate).groupBy(login_col)
             .agg(F.min("request_id").alias("_first_id")))
    stored = (users.select(F.col("user_login").alias(login_col))
              .distinct().withColumn("_stored", F.lit(True)))
    claims = (first.join(stored, login_col, "full")
              .withColumnRenamed(login_col, "_claimed"))
    marked = left_lookup(requests, claims, login_col, "_claimed")
    taken = (F.coalesce(F.col("_stored"), F.lit(False))
             | F.coalesce(F.col("request_id") != F.col("_first_id"), F.lit(False)))
    return (marked.withColumn("login_taken", taken)
            .drop("_first_id", "_stored", "_claimed"))


def hash_password(password: Column, salt_source: Column) -> Column:
    """A salted one-way SHA-256 hash: ``sha256$<salt>$<hex digest>``.

    The salt is derived from ``salt_source`` (the request id), so it is
    unique per account and stable when a task is retried.
    """
    salt = F.substring(F.regexp_replace(ids.name_uuid(ids.USER_SALT_NAMESPACE, salt_source),
                                        "-", ""), 1, 16)
    digest = F.sha2(F.concat(salt, F.lit("$"), password), 256)
    return F.concat(F.lit("sha256$"), salt, F.lit("$"), digest)


def seed_rows_to_add(seed_users: DataFrame, users: DataFrame) -> DataFrame:
    """Starter users to insert, in seed file order, with new serial ids.

    Nothing is added when a stored user has the marker login; otherwise
    each seed row whose login no stored user has is added, numbered from
    ``max(user_id) + 1`` in seed file order (file path, then row index).
    """
    ordered = seed_users.select(
        "user_login", "user_password", "user_role",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    seeded = users.where(F.col("user_login") == SEED_MARKER_LOGIN).limit(1).count() > 0
    if seeded:
        ordered = ordered.limit(0)
    stored = users.select("user_login")
    fresh = ordered.join(stored, "user_login", "left_anti")
    keyed = fresh.withColumn("_order", F.struct("_file", "_row"))
    base = max_user_id(users)
    numbered = assign_serial_ids(keyed, "_order", base)
    return numbered.select("user_id", "user_login", "user_password", "user_role")


def foreign_key_rows(sessions: DataFrame, visits: DataFrame, users: DataFrame) -> DataFrame:
    """Every session and visit with ``has_user``: does its user exist?

    ``user_id`` is the users key, so the users side is joined as it is: both
    sides are plain shuffles, which lets AQE split a user with very many
    sessions or visits across tasks.
    """
    known = users.select("user_id").withColumn("has_user", F.lit(True))
    rows = (sessions.select(F.lit("sessions").alias("table_name"),
                            F.col("session_token").alias("row_key"), "user_id")
            .unionByName(visits.select(F.lit("visits").alias("table_name"),
                                       F.col("visit_id").cast("string").alias("row_key"),
                                       "user_id")))
    return (rows.join(known, "user_id", "left")
            .select("table_name", "row_key", "user_id",
                    F.coalesce("has_user", F.lit(False)).alias("has_user")))
