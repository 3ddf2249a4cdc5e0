"""Sessions: token lookups, lifetime, logout and login.

A request names its session by token.  The lookup from token to session to
user is done once per table, not once per request: the sessions are joined
to the users first (both dimension tables), keyed by the normalised token,
and every request table then needs a single equi-join on that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import tokens
from souk.operators.skew import left_lookup

SESSION_LIFETIME = "INTERVAL 24 HOURS"


def users_by_id(users: DataFrame) -> DataFrame:
    """Users keyed by ``user_id``, the table's primary key."""
    return users.select("user_id", "user_role", "user_login")


def session_directory(sessions: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Sessions keyed by normalised token, with their user's role.

    Columns: ``token_key``, ``session_token``, ``user_id``, ``session_start``,
    ``session_end`` and, when ``users`` is given, ``user_exists`` and
    ``user_role``.  Tokens that are not UUIDs can never be matched and are
    left out.  The final aggregate makes the key unique.
    """
    s = (sessions
         .withColumn("token_key", tokens.token_key(F.col("session_token")))
         .where(F.col("token_key").isNotNull()))
    fields = ["session_token", "user_id", "session_start", "session_end"]
    if users is not None:
        u = users_by_id(users).select("user_id", "user_role",
                                      F.lit(True).alias("user_exists"))
        s = (s.join(u, "user_id", "left")
             .withColumn("user_exists", F.coalesce("user_exists", F.lit(False))))
        fields += ["user_exists", "user_role"]
    return (s.groupBy("token_key")
            .agg(F.min(F.struct(*fields)).alias("_s"))
            .select("token_key", *[F.col(f"_s.{c}").alias(c) for c in fields]))


def live_at(start: Column, end: Column, t: Column) -> Column:
    """True when a session is live at wall time ``t``.

    Live from its start, for 24 hours, and before its logout: NULL start is
    never live; ``start <= t < start + 24h``; ``t < end`` when it has ended.
    """
    return F.coalesce(
        start.isNotNull() & (start <= t) & (t < start + F.expr(SESSION_LIFETIME))
        & (end.isNull() | (t < end)),
        F.lit(False))


def attach_sessions(requests: DataFrame, directory: DataFrame,
                    token_col: str = "session_token") -> DataFrame:
    """Left-join each request to the session its token names.

    Adds ``has_token`` (a token was sent) and ``session_found``, plus the
    directory columns.  Rows without a usable key are given a unique
    non-matching key, so NULL and malformed tokens do not pile up in one
    shuffle partition; a hot session can be split over several tasks (see
    :mod:`souk.operators.skew`).
    """
    key = tokens.token_key(F.col(token_col))
    left = (requests
            .withColumn("has_token", tokens.present(F.col(token_col)))
            .withColumn("_tk", tokens.join_key(key, F.col("request_id"))))
    right = directory.withColumnRenamed("session_token", "matched_token")
    joined = left_lookup(left, right, "_tk", "token_key")
    return (joined.withColumn("session_found", F.col("token_key").isNotNull())
            .drop("_tk"))


def session_status(t: Column | None = None, check_user: bool = True) -> Column:
    """Status of the session check on rows from :func:`attach_sessions`.

    ``no_token``, then ``invalid_session`` (token unknown or malformed, or,
    when a time ``t`` is given, the session is not live at ``t``), then
    ``user_not_found``, else ``ok``.
    """
    status = (F.when(~F.col("has_token"), "no_token")
              .when(~F.col("session_found"), "invalid_session"))
    if t is not None:
        status = status.when(~live_at(F.col("session_start"), F.col("session_end"), t),
                             "invalid_session")
    if check_user:
        status = status.when(~F.col("user_exists"), "user_not_found")
    return status.otherwise("ok")


def latest_logouts(logouts: DataFrame, directory: DataFrame,
                   time_col: str = "logout_at") -> DataFrame:
    """The latest logout time per session named by the logout requests.

    Logouts are reduced per token key before the join (a partial aggregate,
    so a session logged out many times costs one row per map task), then
    matched to the directory.  Unknown and malformed tokens drop out.
    """
    per_key = (logouts
               .withColumn("token_key", tokens.token_key(F.col("session_token")))
               .where(F.col("token_key").isNotNull())
               .groupBy("token_key").agg(F.max(time_col).alias("new_end")))
    return per_key.join(directory, "token_key", "inner")


def close_sessions(sessions: DataFrame, latest: DataFrame) -> DataFrame:
    """Sessions with ``session_end`` set from the latest logout of each.

    ``latest`` holds ``session_token`` and ``new_end`` for matched sessions.
    A matched session's end is replaced, even by an earlier time; all other
    columns and all other sessions are unchanged.
    """
    upd = latest.select(F.col("session_token").alias("_tok"), "new_end")
    joined = sessions.join(upd, sessions["session_token"] == upd["_tok"], "left")
    return joined.select(
        "session_token", "user_id", "session_start",
        F.when(F.col("_tok").isNotNull(), F.col("new_end"))
        .otherwise(F.col("session_end")).alias("session_end"))
