"""Accounts and sessions: sign-up, login, logout and the session check.

Every pipeline returns one row per distinct request with a ``status``; the
refusal reasons, in order of precedence, are listed on each function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import ids, tokens
from souk.functions.clock import utc_wall_literal, utc_wall_time
from souk.operators import accounts as A
from souk.operators import sessions as S
from souk.operators.requests import distinct_requests
from souk.operators.skew import left_lookup
from souk.operators.validation import MAX_ACCOUNT_TEXT, with_account_fields


def _as_of_column(as_of: dt.datetime | None):
    return utc_wall_literal(as_of) if as_of is not None else None


# ---------------------------------------------------------------- session check

def resolve_sessions(requests: DataFrame, sessions: DataFrame,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Token to user id: ``no_token``, ``invalid_session``, else ``ok``.

    ``user_id`` is the session's user (existing or not) for ``ok`` rows.
    With ``as_of`` the session must also be live at that instant.
    """
    req = distinct_requests(requests, "request_id", "session_token")
    joined = S.attach_sessions(req, S.session_directory(sessions))
    status = S.session_status(_as_of_column(as_of), check_user=False)
    return (joined.withColumn("status", status)
            .select("request_id", "status",
                    F.when(F.col("status") == "ok", F.col("user_id")).alias("user_id")))


def resolve_sessions_at_request_time(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """As :func:`resolve_sessions`, with the session lifetime and logout checked
    at each request's own ``received_at`` (UTC wall time)."""
    spark = requests.sparkSession
    req = distinct_requests(requests, "request_id", "session_token", "received_at")
    joined = S.attach_sessions(req, S.session_directory(sessions))
    t = utc_wall_time(spark, F.col("received_at"))
    status = S.session_status(t, check_user=False)
    return (joined.withColumn("status", status)
            .select("request_id", "status",
                    F.when(F.col("status") == "ok", F.col("user_id")).alias("user_id")))


def resolve_roles(requests: DataFrame, sessions: DataFrame, users: DataFrame,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """Token to role: ``no_token``, ``invalid_session``, ``user_not_found``, else ``ok``."""
    req = distinct_requests(requests, "request_id", "session_token")
    joined = S.attach_sessions(req, S.session_directory(sessions, users))
    status = S.session_status(_as_of_column(as_of))
    ok = F.col("status") == "ok"
    return (joined.withColumn("status", status)
            .select("request_id", "status", F.when(ok, F.col("user_id")).alias("user_id"),
                    F.when(ok, F.col("user_role")).alias("user_role")))


def sessions_of_requests(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """The stored session token and user id each request's token names."""
    req = distinct_requests(requests, "request_id", "session_token")
    joined = S.attach_sessions(req, S.session_directory(sessions))
    return joined.select("request_id", F.col("matched_token").alias("session_token"),
                         "user_id")


def session_liveness(sessions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``live`` for every session at ``as_of`` (24-hour lifetime and logout)."""
    t = utc_wall_literal(as_of)
    return sessions.select("session_token",
                           S.live_at(F.col("session_start"), F.col("session_end"), t)
                           .alias("live"))


# ---------------------------------------------------------------- logout

def _logouts(logouts: DataFrame) -> DataFrame:
    spark = logouts.sparkSession
    req = distinct_requests(logouts, "request_id", "session_token", "received_at")
    return req.withColumn("logout_at", utc_wall_time(spark, F.col("received_at")))


def session_closures(logouts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions named by logouts: new end (latest logout) and previous end."""
    latest = S.latest_logouts(_logouts(logouts), S.session_directory(sessions))
    return latest.select("session_token", F.col("new_end").alias("session_end"),
                         F.col("session_end").alias("previous_end"))


def close_sessions(logouts: DataFrame, sessions: DataFrame) -> DataFrame:
    """The sessions table after the logouts: matched sessions end at their latest logout."""
    latest = S.latest_logouts(_logouts(logouts), S.session_directory(sessions))
    return S.close_sessions(sessions, latest)


def logout_outcomes(logouts: DataFrame, sessions: DataFrame) -> DataFrame:
    """``no_token`` without a token, else ``ok`` (unknown sessions too); ``matched``."""
    req = distinct_requests(logouts, "request_id", "session_token")
    joined = S.attach_sessions(req, S.session_directory(sessions))
    return joined.select(
        "request_id",
        F.when(F.col("has_token"), "ok").otherwise("no_token").alias("status"),
        F.col("session_found").alias("matched"))


def normalised_tokens(logouts: DataFrame) -> DataFrame:
    """Each logout request's token in canonical UUID form, NULL when malformed."""
    req = distinct_requests(logouts, "request_id", "session_token")
    return req.select("request_id", tokens.canonical(F.col("session_token")).alias("token_norm"))


# ---------------------------------------------------------------- login

def _users_by_login(users: DataFrame) -> DataFrame:
    return (users.groupBy("user_login")
            .agg(F.min("user_id").alias("user_id")))


def check_logins(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Each login attempt with its login, the account of that name and its status."""
    req = with_account_fields(
        distinct_requests(attempts, "request_id", "payload", "password_ok", "received_at"),
        with_role=False)
    by_login = _users_by_login(users).withColumnRenamed("user_login", "_login")
    joined = left_lookup(req, by_login, "user_login", "_login").drop("_login")
    status = (F.when(~F.col("payload_ok"), "invalid_request")
              .when(F.col("user_id").isNull() | ~F.coalesce(F.col("password_ok"), F.lit(False)),
                    "invalid_credentials")
              .otherwise("ok"))
    return joined.select("request_id", "user_login", "user_id", "received_at", status.alias("status"))


def open_sessions(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Login outcomes: ``invalid_request``, ``invalid_credentials``, else ``ok``.

    The login must equal a stored login exactly (case, spaces and Unicode
    count) and the password must have matched (``password_ok``); an unknown
    login and a wrong password give the same answer.  An ``ok`` row gets a
    new random session token and starts its session at ``received_at``
    (UTC wall time).  Tokens are random, so write the result once and derive
    the new session rows from what was written.
    """
    spark = attempts.sparkSession
    ok = F.col("status") == "ok"
    return check_logins(attempts, users).select(
        "request_id", "status",
        F.when(ok, F.col("user_id")).alias("user_id"),
        F.when(ok, ids.random_uuid()).alias("session_token"),
        F.when(ok, utc_wall_time(spark, F.col("received_at"))).alias("session_start"))


def new_session_rows(login_outcomes: DataFrame) -> DataFrame:
    """Session rows for the ``ok`` logins: open, so ``session_end`` is NULL."""
    return (login_outcomes.where(F.col("status") == "ok")
            .select("session_token", "user_id", "session_start",
                    F.lit(None).cast("timestamp_ntz").alias("session_end"), "request_id"))


def users_by_login(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """The account each login attempt names, by exact login."""
    req = with_account_fields(distinct_requests(attempts, "request_id", "payload"),
                              with_role=False)
    u = users.select("user_login", "user_id", "user_role")
    return (req.join(u, req["user_login"] == u["user_login"], "left")
            .select("request_id", req["user_login"], "user_id", "user_role"))


# ---------------------------------------------------------------- sign-up

def register_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Sign-up outcomes with new serial user ids, plus the rows to store.

    Statuses: ``invalid_request`` (body not an object with string login and
    password and a role of exactly admin, seller or customer),
    ``role_not_allowed`` (admin), ``value_too_long`` (login over 255
    characters), ``duplicate_login`` (login stored already, or claimed by an
    earlier accepted request), else ``ok``.  A refused request claims no
    login.  ``ok`` rows get ``max(user_id)`` plus their rank by request id.

    Columns: request_id, status, user_id, user_login, user_role and
    ``password_hash`` (NULL unless ``ok``), which is what gets stored.
    """
    req = with_account_fields(distinct_requests(requests, "request_id", "payload"))
    too_long = F.coalesce(F.char_length("user_login") > MAX_ACCOUNT_TEXT, F.lit(False))
    pre = (F.when(~F.col("payload_ok"), "invalid_request")
           .when(~F.col("user_role").isin(*A.SELF_SERVICE_ROLES), "role_not_allowed")
           .when(too_long, "value_too_long"))
    staged = req.withColumn("pre_status", pre)
    marked = A.first_claims(staged, users, F.col("pre_status").isNull())
    decided = marked.withColumn(
        "status", F.coalesce(F.col("pre_status"),
                             F.when(F.col("login_taken"), "duplicate_login").otherwise("ok")))
    # hashed before anything is written: plain passwords never reach storage
    decided = decided.select(
        "request_id", "status", "user_login", "user_role",
        F.when(F.col("status") == "ok",
               A.hash_password(F.col("user_password"), F.col("request_id")))
        .alias("password_hash")).checkpoint()
    ok = decided.where(F.col("status") == "ok")
    numbered = A.assign_serial_ids(ok, "request_id", A.max_user_id(users))
    accepted = numbered.select("request_id", "status", "user_id", "user_login", "user_role",
                               "password_hash")
    refused = decided.where(F.col("status") != "ok").select(
        "request_id", "status", F.lit(None).cast("bigint").alias("user_id"),
        "user_login", "user_role", F.lit(None).cast("string").alias("password_hash"))
    return accepted.unionByName(refused)


def stored_users(registrations: DataFrame) -> DataFrame:
    """Users rows for the accepted sign-ups; only the password hash is kept."""
    return (registrations.where(F.col("status") == "ok")
            .select("user_id", "user_login", F.col("password_hash").alias("user_password"),
                    "user_role"))


def account_validation(requests: DataFrame) -> DataFrame:
    """Whether each sign-up body is valid, with its login and role strings."""
    req = with_account_fields(distinct_requests(requests, "request_id", "payload"))
    return req.select("request_id", F.col("payload_ok").alias("valid"), "user_login",
                      "user_role")


def role_filter(requests: DataFrame) -> DataFrame:
    """For valid sign-ups: ``role_not_allowed`` for admin, ``ok`` for the others."""
    req = with_account_fields(distinct_requests(requests, "request_id", "payload"))
    return (req.where(F.col("payload_ok"))
            .select("request_id", "user_role",
                    F.when(F.col("user_role").isin(*A.SELF_SERVICE_ROLES), "ok")
                    .otherwise("role_not_allowed").alias("status")))


def unique_logins(requests: DataFrame, users: DataFrame) -> DataFrame:
    """For valid seller and customer sign-ups: ``duplicate_login`` or ``ok``."""
    req = with_account_fields(distinct_requests(requests, "request_id", "payload"))
    cand = req.where(F.col("payload_ok") & F.col("user_role").isin(*A.SELF_SERVICE_ROLES))
    marked = A.first_claims(cand, users, F.lit(True))
    return marked.select("request_id", "user_login",
                         F.when(F.col("login_taken"), "duplicate_login").otherwise("ok")
                         .alias("status"))


def failure_streaks(logins: DataFrame) -> DataFrame:
    """Unbroken runs of failed logins on one login name, from :func:`check_logins` rows.

    A streak is known by how many accepted logins on its name came before it.
    Those are counted within blocks of request ids, then over the blocks, so
    a name under attack is never sorted in one task: a block holds at most
    ``2**20`` requests, and a name has one row a block after that.  Store
    ``logins`` first, as they are read twice.
    """
    block = F.shiftright("request_id", 20).alias("block")
    ok, failed = F.col("status") == "ok", F.col("status") == "invalid_credentials"
    tried = logins.where(ok | failed).select("*", block)
    # Accepted logins in earlier blocks, and on the name altogether.
    by_name = Window.partitionBy("user_login")
    earlier = by_name.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (tried.groupBy("user_login", "block").agg(F.count_if(ok).alias("oks"))
              .select("user_login", "block",
                      F.coalesce(F.sum("oks").over(earlier), F.lit(0)).alias("oks_earlier"),
                      F.sum("oks").over(by_name).alias("oks_in_all")))
    in_block = Window.partitionBy("user_login", "block").orderBy("request_id")
    attempt = F.struct("request_id", "received_at")
    pieces = (tried.withColumn("oks_before", F.count_if(ok).over(in_block)).where(failed)
              .groupBy("user_login", "block", "oks_before")
              .agg(F.max("user_id").alias("user_id"), F.count("*").alias("failures"),
                   F.min(attempt).alias("first"), F.max(attempt).alias("last")))
    return (pieces.join(blocks, ["user_login", "block"])
            .groupBy("user_login", (F.col("oks_earlier") + F.col("oks_before")).alias("oks_before"))
            .agg(F.max("user_id").alias("user_id"), F.sum("failures").alias("failures"),
                 F.min("first").alias("first"), F.max("last").alias("last"),
                 F.max("oks_in_all").alias("oks_in_all"))
            .select(F.col("first.request_id").alias("first_request_id"), "user_login", "user_id",
                    "failures", F.col("first.received_at").alias("first_at"),
                    F.col("last.received_at").alias("last_at"),
                    (F.col("oks_in_all") > F.col("oks_before")).alias("then_ok")))
