"""Identifiers: replayable name-based UUIDs and random session tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name spaces of the derived ids; each kind of id hashes its own prefix.
SALE_NAMESPACE = "souk/sale"
PRODUCT_NAMESPACE = "souk/product"
USER_SALT_NAMESPACE = "souk/user-salt"


def name_uuid(namespace: str, name: Column) -> Column:
    """A UUID text derived from ``namespace`` and ``name``.

    The MD5 digest of ``namespace:name`` is laid out as an RFC 9562 version 8
    UUID (version nibble 8, variant bits 10), lower-case, 8-4-4-4-12.  The
    same name always gives the same id, so a rerun or a retried task
    reproduces its ids; distinct names give distinct ids with overwhelming
    probability.  Random version 4 ids can never equal one of these, as the
    version nibble differs.
    """
    h = F.md5(F.concat(F.lit(namespace + ":"), name.cast("string")))
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-8"),
        F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3),
        F.lit("-"), F.substring(h, 21, 12))


def random_uuid() -> Column:
    """A random version 4 UUID per row, for values that must not be guessable."""
    return F.expr("uuid()")
