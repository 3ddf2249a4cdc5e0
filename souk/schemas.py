"""Declared schemas of the marketplace tables and of the job outcomes.

Tables are always read with these schemas, never with inference, so a file
that drifts fails loudly instead of changing a type downstream.
"""

from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCT_FIELDS = ("product_id", "product_name", "product_description",
                  "category", "price", "seller_id")
CATALOG_COLUMNS = PRODUCT_FIELDS + ("created_at", "updated_at")

PRODUCTS = _schema(
    ("product_id", StringType()), ("product_name", StringType()),
    ("product_description", StringType()), ("category", StringType()),
    ("price", DoubleType()), ("seller_id", LongType()),
    ("created_at", TimestampType()), ("updated_at", TimestampType()))

PRODUCT_ROWS = StructType(PRODUCTS.fields[:6])

USERS = _schema(
    ("user_id", LongType()), ("user_login", StringType()),
    ("user_password", StringType()), ("user_role", StringType()))

SESSIONS = _schema(
    ("session_token", StringType()), ("user_id", LongType()),
    ("session_start", TimestampNTZType()), ("session_end", TimestampNTZType()))

VISITS = _schema(
    ("visit_id", LongType()), ("user_id", LongType()),
    ("visit_time", TimestampNTZType()))

PURCHASE_REQUESTS = _schema(
    ("request_id", LongType()), ("session_token", StringType()),
    ("payload", StringType()), ("received_at", TimestampType()))

PRODUCT_REQUESTS = PURCHASE_REQUESTS

REGISTRATION_REQUESTS = _schema(
    ("request_id", LongType()), ("payload", StringType()),
    ("received_at", TimestampType()))

LOGIN_ATTEMPTS = _schema(
    ("request_id", LongType()), ("payload", StringType()),
    ("password_ok", BooleanType()), ("received_at", TimestampType()))

LOGOUT_REQUESTS = _schema(
    ("request_id", LongType()), ("session_token", StringType()),
    ("received_at", TimestampType()))

SEED_USERS = _schema(
    ("user_login", StringType()), ("user_password", StringType()),
    ("user_role", StringType()))

# The purchases topic as the broker keeps it.
PURCHASE_TOPIC = _schema(
    ("message_offset", LongType()), ("value", BinaryType()),
    ("published_at", TimestampType()))

TABLES = {
    "products": PRODUCTS,
    "users": USERS,
    "sessions": SESSIONS,
    "visits": VISITS,
    "purchase_requests": PURCHASE_REQUESTS,
    "product_requests": PRODUCT_REQUESTS,
    "registration_requests": REGISTRATION_REQUESTS,
    "login_attempts": LOGIN_ATTEMPTS,
    "logout_requests": LOGOUT_REQUESTS,
    "seed_users": SEED_USERS,
    "purchase_messages": PURCHASE_TOPIC,
}

# Outcome schemas.
PURCHASE_OUTCOMES = _schema(
    ("request_id", LongType()), ("status", StringType()),
    ("customer_id", LongType()), ("product_id", StringType()),
    ("sell_id", StringType()), ("price", DoubleType()),
    ("seller_id", LongType()))

PURCHASE_EVENTS = _schema(
    ("request_id", LongType()), ("customer_id", LongType()),
    ("product_id", StringType()), ("sell_id", StringType()),
    ("price", DoubleType()), ("seller_id", LongType()))

PURCHASE_MESSAGES = _schema(("request_id", LongType()), ("value", BinaryType()))

LISTING_OUTCOMES = _schema(
    ("request_id", LongType()), ("status", StringType()),
    ("product_id", StringType()), ("product_name", StringType()),
    ("product_description", StringType()), ("category", StringType()),
    ("price", DoubleType()), ("seller_id", LongType()))

REGISTRATION_OUTCOMES = _schema(
    ("request_id", LongType()), ("status", StringType()),
    ("user_id", LongType()), ("user_login", StringType()),
    ("user_role", StringType()))

LOGIN_OUTCOMES = _schema(
    ("request_id", LongType()), ("status", StringType()),
    ("user_id", LongType()), ("session_token", StringType()),
    ("session_start", TimestampNTZType()))

# Sign-up outcomes as the pipeline writes them: with the hash to store.
REGISTRATION_RESULTS = StructType(REGISTRATION_OUTCOMES.fields
                                  + [StructField("password_hash", StringType(), True)])
