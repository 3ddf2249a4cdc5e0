"""Typed access to JSON request bodies.

A body is parsed once into a VARIANT with ``try_parse_json``; text that is
not JSON (empty, cut short, duplicate keys) parses to NULL instead of failing
the job.  Field checks then look at the JSON type of each value, so the
string ``"5"``, the number ``5`` and JSON ``null`` stay distinct, which a
plain ``from_json`` into a typed struct cannot tell apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON types of numbers as reported by schema_of_variant.
_INTEGRAL_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_KINDS = ("FLOAT", "DOUBLE")

# Text accepted as a decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse(payload: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not one JSON value.

    The parser ignores what follows the first value.  So the text is parsed
    as the first element of an array whose second is the text's own digest,
    which only comes second when the text holds exactly one value.
    """
    digest = F.md5(payload)
    pair = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == digest,
                  F.try_variant_get(pair, "$[0]", "variant"))


def with_values(rows: DataFrame, body: Column, values: dict[str, Column]) -> DataFrame:
    """``rows`` with ``values``, expressions over column ``_doc``, read from each body.

    A filter on a plain computed column is moved below the projection that
    computes it, and takes a copy of the parsing along for each value it names.
    Filters don't pass a generator, so the values come out of one, and each
    body is parsed once whatever is asked of them later.
    """
    kept = [c for c in rows.columns if c not in values]
    fields = F.struct(*[value.alias(name) for name, value in values.items()])
    return rows.withColumn("_doc", parse(body)).select(*kept, F.inline(F.array(fields)))


def is_object(doc: Column) -> Column:
    """True when the parsed body is a JSON object."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def field(doc: Column, name: str) -> Column:
    """The value under key ``name`` as a VARIANT; NULL when the key is absent."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def kind(doc: Column, name: str) -> Column:
    """JSON type of key ``name``: STRING, BIGINT, DECIMAL(p,s), VOID for null, ..."""
    return F.schema_of_variant(field(doc, name))


def has_key(doc: Column, name: str) -> Column:
    """True when the object holds key ``name``, even with a null value."""
    return field(doc, name).isNotNull()


def is_string(doc: Column, name: str) -> Column:
    return F.coalesce(kind(doc, name) == "STRING", F.lit(False))


def is_null_or_missing(doc: Column, name: str) -> Column:
    return F.coalesce(kind(doc, name) == "VOID", F.lit(True))


def is_number(doc: Column, name: str) -> Column:
    k = kind(doc, name)
    return F.coalesce(k.isin(*_INTEGRAL_KINDS, *_FLOAT_KINDS) | k.startswith("DECIMAL"),
                      F.lit(False))


def integer_value(doc: Column, name: str) -> Column:
    """The value of key ``name`` when it is a 64-bit JSON integer, else NULL."""
    whole = F.coalesce(kind(doc, name).isin(*_INTEGRAL_KINDS), F.lit(False))
    return F.when(whole, F.try_variant_get(doc, f"$.{name}", "bigint"))


def string_value(doc: Column, name: str) -> Column:
    """The value of key ``name`` when it is a JSON string, else NULL."""
    return F.when(is_string(doc, name), F.try_variant_get(doc, f"$.{name}", "string"))


def number_value(doc: Column, name: str) -> Column:
    """The value of key ``name`` as DOUBLE when it is a JSON number, else NULL."""
    return F.when(is_number(doc, name), F.try_variant_get(doc, f"$.{name}", "double"))


def decimal_value(doc: Column, name: str) -> Column:
    """A JSON number, or a JSON string that reads as a decimal number, as DOUBLE."""
    text = string_value(doc, name)
    from_text = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.coalesce(number_value(doc, name), from_text)
