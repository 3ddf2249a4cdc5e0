"""Session tokens compared as UUIDs.

Tokens arrive from clients in any letter case, with or without hyphens, or
damaged.  Two tokens match when, with hyphens removed and letters
lower-cased, both are the same 32 hex digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX32 = r"^[0-9a-f]{32}\z"


def present(token: Column) -> Column:
    """A token was sent: not NULL and not empty."""
    return F.coalesce(token != "", F.lit(False))


def token_key(token: Column) -> Column:
    """The 32 lower-case hex digits of a token, or NULL when it is malformed."""
    digits = F.lower(F.translate(token, "-", ""))
    return F.when(digits.rlike(HEX32), digits)


def canonical(token: Column) -> Column:
    """The token in canonical 8-4-4-4-12 form, or NULL when it is malformed."""
    key = token_key(token)
    return F.when(key.isNotNull(), F.concat_ws(
        "-", F.substring(key, 1, 8), F.substring(key, 9, 4),
        F.substring(key, 13, 4), F.substring(key, 17, 4),
        F.substring(key, 21, 12)))


def join_key(key: Column, row_id: Column) -> Column:
    """A join key that spreads rows without a usable key.

    Rows whose key is NULL would all hash to one shuffle partition; giving
    each its own value that no hex key can equal keeps them spread out and
    still unmatched.
    """
    return F.coalesce(key, F.concat(F.lit("~"), row_id.cast("string")))
