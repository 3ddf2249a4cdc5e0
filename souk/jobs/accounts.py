"""Account and session jobs over a folder of tables.

Jobs that change account tables work on an account store created for the
run below the shared work root, starting from the tables in the folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.jobs.common import write_once
from souk.operators import accounts as A
from souk.operators.requests import distinct_requests
from souk.operators.validation import with_account_constraints
from souk.plans import accounts as plan
from souk.plans import purchases as purchase_plan
from souk.session import new_work_dir
from souk.sources.accounts import ACCOUNT_TABLES, AccountStore, read_in_ranges
from souk.sources.tables import TableFolder


def _store(spark: SparkSession, t: TableFolder, *tables: str) -> AccountStore:
    """A new account store for this run, holding copies of ``tables``."""
    store = AccountStore(spark, new_work_dir(spark, "accounts"))
    for name in tables:
        store.write_new(name, getattr(t, name))
    return store


# ---------------------------------------------------------------- session check

def resolve_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session check of every purchase request: status and user id."""
    t = TableFolder(spark, tables_dir)
    return plan.resolve_sessions(t.purchase_requests, t.sessions)


def resolve_sessions_at_request_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session check of every purchase request at the time it was received."""
    t = TableFolder(spark, tables_dir)
    return plan.resolve_sessions_at_request_time(t.purchase_requests, t.sessions)


def registration_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up requests per outcome status."""
    t = TableFolder(spark, tables_dir)
    outcomes = plan.register_users(t.registration_requests, t.users)
    return purchase_plan.status_counts(outcomes)


def login_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login attempts per outcome status."""
    t = TableFolder(spark, tables_dir)
    return purchase_plan.status_counts(plan.open_sessions(t.login_attempts, t.users))


def login_failure_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of failed logins on one name, and whether a successful one followed."""
    t = TableFolder(spark, tables_dir)
    return plan.failure_streaks(write_once(plan.check_logins(t.login_attempts, t.users), "logins"))


def resolve_roles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caller's role for every purchase request, or why it has none."""
    t = TableFolder(spark, tables_dir)
    return plan.resolve_roles(t.purchase_requests, t.sessions, t.users)


def session_to_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session and user each purchase request's token names."""
    t = TableFolder(spark, tables_dir)
    return plan.sessions_of_requests(t.purchase_requests, t.sessions)


def latest_session_start(sessions: DataFrame) -> dt.datetime:
    """The latest recorded session start, as a UTC instant."""
    value = sessions.agg(F.max("session_start")).first()[0]
    return (value or dt.datetime(1970, 1, 1)).replace(tzinfo=dt.timezone.utc)


def session_validity_job(spark: SparkSession, tables_dir: str,
                         as_of: dt.datetime | None = None) -> DataFrame:
    """Which sessions are live at ``as_of`` (default: the latest session start)."""
    t = TableFolder(spark, tables_dir)
    sessions = t.sessions
    return plan.session_liveness(sessions, as_of or latest_session_start(sessions))


# ---------------------------------------------------------------- logout

def session_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged-out session's new end time and its previous one."""
    t = TableFolder(spark, tables_dir)
    return plan.session_closures(t.logout_requests, t.sessions)


def close_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sessions table after the logouts, written as a new snapshot."""
    t = TableFolder(spark, tables_dir)
    return write_once(plan.close_sessions(t.logout_requests, t.sessions), "sessions-closed")


def logout_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer to each logout request and whether it named a session."""
    t = TableFolder(spark, tables_dir)
    return plan.logout_outcomes(t.logout_requests, t.sessions)


def uuid_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logout request's token in canonical UUID form."""
    return plan.normalised_tokens(TableFolder(spark, tables_dir).logout_requests)


# ---------------------------------------------------------------- login

def _login(spark: SparkSession, t: TableFolder, store: AccountStore,
           users: DataFrame) -> DataFrame:
    outcomes = write_once(plan.open_sessions(t.login_attempts, users), "login-outcomes")
    store.append("sessions", plan.new_session_rows(outcomes))
    return outcomes


def open_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login outcomes; a new session is appended for each accepted login."""
    t = TableFolder(spark, tables_dir)
    store = _store(spark, t, "sessions")
    return _login(spark, t, store, t.users)


def session_open_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new session rows opened by the accepted logins."""
    return plan.new_session_rows(open_sessions_job(spark, tables_dir))


def account_table_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sessions table after inserting the sessions of accepted logins."""
    t = TableFolder(spark, tables_dir)
    store = _store(spark, t, "sessions")
    _login(spark, t, store, t.users)
    return store.read("sessions")


def user_by_login_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account each login attempt names."""
    t = TableFolder(spark, tables_dir)
    return plan.users_by_login(t.login_attempts, t.users)


# ---------------------------------------------------------------- sign-up

def _register(spark: SparkSession, t: TableFolder, store: AccountStore) -> DataFrame:
    users = store.read("users")
    outcomes = write_once(plan.register_users(t.registration_requests, users),
                          "registration-outcomes")
    store.append("users", plan.stored_users(outcomes))
    return outcomes


def register_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up outcomes; accepted users are appended with hashed passwords."""
    t = TableFolder(spark, tables_dir)
    store = _store(spark, t, "users")
    return _register(spark, t, store).drop("password_hash")


def serial_id_assign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serial user id given to each accepted sign-up."""
    return (register_users_job(spark, tables_dir)
            .where(F.col("status") == "ok").select("request_id", "user_id"))


def account_request_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each sign-up body is valid, with its login and role."""
    return plan.account_validation(TableFolder(spark, tables_dir).registration_requests)


def registration_role_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sign-ups: refused for admin, allowed for sellers and customers."""
    return plan.role_filter(TableFolder(spark, tables_dir).registration_requests)


def column_constraints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required-value and length checks of each sign-up object."""
    t = TableFolder(spark, tables_dir)
    req = with_account_constraints(distinct_requests(t.registration_requests,
                                                     "request_id", "payload"))
    return (req.where(F.col("is_object"))
            .select("request_id", F.col("constraint_status").alias("status"), "login_length"))


def unique_key_enforce_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid seller and customer sign-ups: is the login still free?"""
    t = TableFolder(spark, tables_dir)
    return plan.unique_logins(t.registration_requests, t.users)


def foreign_key_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session and visit, with whether its user exists."""
    t = TableFolder(spark, tables_dir)
    return A.foreign_key_rows(t.sessions, t.visits, t.users)


# ---------------------------------------------------------------- starter users

def seed_users_if_absent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users table after inserting the starter users that are missing."""
    t = TableFolder(spark, tables_dir)
    users = t.users
    added = write_once(A.seed_rows_to_add(t.seed_users, users), "seeded-users")
    return users.unionByName(added)


def init_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the missing account tables and insert the missing starter users.

    Returns the inserted rows only.
    """
    t = TableFolder(spark, tables_dir)
    store = _store(spark, t, "users")
    store.create_missing()
    added = write_once(A.seed_rows_to_add(t.seed_users, store.read("users")), "seeded-users")
    store.append("users", added)
    return added


def account_tables_create_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the missing account tables next to a copy of the users, then drop them.

    One row per account table: whether it existed, whether it was created,
    its rows once created, and whether it exists after the tables created
    here are dropped again (newest first); existing tables are kept.
    """
    t = TableFolder(spark, tables_dir)
    store = _store(spark, t, "users")
    before = {name: store.exists(name) for name in ACCOUNT_TABLES}
    created = set(store.create_missing())
    rows = {name: store.read(name).count() for name in ACCOUNT_TABLES}
    store.drop_created()
    report = [(name, before[name], name in created, rows[name], store.exists(name))
              for name in ACCOUNT_TABLES]
    return spark.createDataFrame(report, "table_name string, existed_before boolean, "
                                 "created boolean, rows bigint, exists_after_drop boolean")


def account_table_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users and sessions tables, each read as parallel ranges of user id."""
    t = TableFolder(spark, tables_dir)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    users, sessions = (read_in_ranges(rows, "user_id", parts).withColumn("table_name", F.lit(name))
                       for name, rows in (("users", t.users), ("sessions", t.sessions)))
    return (users.unionByName(sessions, allowMissingColumns=True)
            .select("table_name", "user_id", "user_login", "user_password", "user_role",
                    "session_token", "session_start", "session_end"))


# ---------------------------------------------------------------- whole chain

def account_lifecycle(store: AccountStore, registrations: DataFrame, logins: DataFrame,
                      purchases: DataFrame, logouts: DataFrame, products: DataFrame
                      ) -> DataFrame:
    """Sign-up, login, purchase and logout, each on the tables the last one left.

    ``store`` holds the users and sessions tables; new users and sessions
    are appended to it, and the closed-sessions snapshot is written next to
    it.  One row per stage and distinct request with that stage's status.
    """
    registered = write_once(plan.register_users(registrations, store.read("users")),
                            "registration-outcomes")
    store.append("users", plan.stored_users(registered))
    users = store.read("users")
    logged_in = write_once(plan.open_sessions(logins, users), "login-outcomes")
    store.append("sessions", plan.new_session_rows(logged_in))
    sessions = store.read("sessions")
    bought = write_once(purchase_plan.process_purchases(purchases, sessions, users, products),
                        "purchase-outcomes")
    write_once(plan.close_sessions(logouts, sessions), "sessions-closed")
    logged_out = plan.logout_outcomes(logouts, sessions)
    out = None
    for name, df in (("register", registered), ("login", logged_in), ("purchase", bought),
                     ("logout", logged_out)):
        part = df.select(F.lit(name).alias("stage"), "request_id", "status")
        out = part if out is None else out.unionByName(part)
    return out


def account_lifecycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up, login, purchase and logout as one chain over the folder's tables.

    Each stage runs on the tables the stages before it updated; one status
    row per stage and request (see :func:`account_lifecycle`).
    """
    t = TableFolder(spark, tables_dir)
    store = _store(spark, t, "users", "sessions")
    return account_lifecycle(store, t.registration_requests, t.login_attempts,
                             t.purchase_requests, t.logout_requests, t.products)
