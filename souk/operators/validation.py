"""Request body validation.

Each validator adds typed columns parsed from the JSON ``payload`` and a
boolean that says whether the body meets the request model.  Nothing here
fails on bad input; callers turn the boolean into a status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import payload as J

REGISTRATION_ROLES = ("admin", "seller", "customer")
MAX_ACCOUNT_TEXT = 255


def with_purchase_fields(requests: DataFrame) -> DataFrame:
    """Add ``payload_ok`` and ``product_id`` to purchase requests.

    A body is valid when it is a JSON object whose ``product_id`` is a JSON
    string, of any form (empty, padded, any case).  Other keys are ignored.
    """
    read = J.with_values(requests, F.col("payload"),
                         {"product_id": J.string_value(F.col("_doc"), "product_id")})
    return read.withColumn("payload_ok", F.col("product_id").isNotNull())


def with_listing_fields(requests: DataFrame, narrow_price: bool = False) -> DataFrame:
    """Add ``payload_ok`` and the typed listing fields to product requests.

    Valid bodies are JSON objects with ``product_name``,
    ``product_description`` and ``category`` as JSON strings (empty allowed)
    and ``price`` as a JSON number or a string that reads as a decimal
    number.  Price has no range check.  The parsed fields are kept even for
    invalid bodies; callers null them as needed.  ``narrow_price`` passes the
    price through a 32-bit float, as a FLOAT column would store it.
    """
    d = F.col("_doc")
    price = J.decimal_value(d, "price")
    if narrow_price:
        price = price.cast("float").cast("double")
    out = J.with_values(requests, F.col("payload"), {
        "product_name": J.string_value(d, "product_name"),
        "product_description": J.string_value(d, "product_description"),
        "category": J.string_value(d, "category"),
        "price": price})
    ok = (F.col("product_name").isNotNull() & F.col("product_description").isNotNull()
          & F.col("category").isNotNull() & F.col("price").isNotNull())
    return out.withColumn("payload_ok", ok)


def with_coerced_listing_fields(requests: DataFrame, narrow_price: bool = False) -> DataFrame:
    """Add the leniently coerced ``price`` and ``product_description``.

    This is the rule the catalog writer applies to a listing body: price is
    a JSON number or decimal text as DOUBLE (else NULL); a missing
    description becomes ``''``, a JSON string is kept, and JSON null or any
    other type gives NULL.  A body that is not a JSON object gives NULL in
    both.
    """
    d = F.col("_doc")
    price = J.decimal_value(d, "price")
    if narrow_price:
        price = price.cast("float").cast("double")
    description = (F.when(~J.is_object(d), F.lit(None).cast("string"))
                   .when(~J.has_key(d, "product_description"), F.lit(""))
                   .otherwise(J.string_value(d, "product_description")))
    return J.with_values(requests, F.col("payload"), {
        "price": F.when(J.is_object(d), price), "product_description": description})


def with_account_fields(requests: DataFrame, with_role: bool = True) -> DataFrame:
    """Add ``payload_ok``, ``user_login``, ``user_password`` (and ``user_role``).

    Login and password must be JSON strings (empty allowed).  For sign-ups
    the role must be exactly ``admin``, ``seller`` or ``customer``; case
    counts.  The string fields are kept whenever they are JSON strings.
    """
    d = F.col("_doc")
    names = ("user_login", "user_password", "user_role")[:3 if with_role else 2]
    out = J.with_values(requests, F.col("payload"), {n: J.string_value(d, n) for n in names})
    ok = F.col("user_login").isNotNull() & F.col("user_password").isNotNull()
    if with_role:
        ok = ok & F.coalesce(F.col("user_role").isin(*REGISTRATION_ROLES), F.lit(False))
    return out.withColumn("payload_ok", ok)


def with_account_constraints(requests: DataFrame) -> DataFrame:
    """Add ``is_object``, ``constraint_status`` and ``login_length``.

    The account columns are required and stored as VARCHAR(255):
    ``value_missing`` when login, password or role is absent or JSON null;
    else ``value_too_long`` when login or role is over 255 characters
    (Unicode characters, not bytes; the password is stored hashed, so its
    length does not count); else ``ok``.
    """
    d = F.col("_doc")
    login = J.string_value(d, "user_login")
    role = J.string_value(d, "user_role")
    missing = (J.is_null_or_missing(d, "user_login") | J.is_null_or_missing(d, "user_password")
               | J.is_null_or_missing(d, "user_role"))
    too_long = (F.coalesce(F.char_length(login) > MAX_ACCOUNT_TEXT, F.lit(False))
                | F.coalesce(F.char_length(role) > MAX_ACCOUNT_TEXT, F.lit(False)))
    return J.with_values(requests, F.col("payload"), {
        "is_object": J.is_object(d),
        "constraint_status": (F.when(missing, "value_missing").when(too_long, "value_too_long")
                              .otherwise("ok")),
        "login_length": F.char_length(login).cast("int")})
