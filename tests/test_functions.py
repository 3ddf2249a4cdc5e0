"""Column functions: tokens, derived ids, payload fields, id ranges."""

from __future__ import annotations

import hashlib
import re
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from souk.functions import ids, tokens
from souk.functions import payload as J
from souk.sources.accounts import read_in_ranges

UUID_TEXT = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-8[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def expected_name_uuid(namespace: str, name: str) -> str:
    digest = bytearray(hashlib.md5(f"{namespace}:{name}".encode()).digest())
    digest[6] = (digest[6] & 0x0F) | 0x80
    digest[8] = (digest[8] & 0x3F) | 0x80
    return str(uuid.UUID(bytes=bytes(digest)))


def test_name_uuid_is_an_rfc_version_8_uuid_of_the_md5(spark):
    names = [0, 1, -7, 2**62, 815736140236587008]
    df = spark.createDataFrame([(n,) for n in names], "n bigint")
    got = [r.u for r in df.select(ids.name_uuid(ids.SALE_NAMESPACE, F.col("n")).alias("u"))
           .orderBy("n").collect()]
    want = [expected_name_uuid(ids.SALE_NAMESPACE, str(n)) for n in sorted(names)]
    assert got == want
    assert all(UUID_TEXT.match(u) for u in got)
    assert all(uuid.UUID(u).version == 8 for u in got)


def test_random_uuids_are_version_4_and_distinct(spark):
    df = spark.range(2000).select(ids.random_uuid().alias("u"))
    values = [r.u for r in df.collect()]
    assert len(set(values)) == len(values)
    assert all(uuid.UUID(v).version == 4 and v == v.lower() for v in values)


def _canonical_py(token):
    if token is None or token == "":
        return None
    digits = token.replace("-", "").lower()
    if not re.fullmatch(r"[0-9a-f]{32}", digits):
        return None
    return f"{digits[:8]}-{digits[8:12]}-{digits[12:16]}-{digits[16:20]}-{digits[20:]}"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(
    st.uuids().map(str),
    st.uuids().map(lambda u: str(u).upper()),
    st.uuids().map(lambda u: u.hex),
    st.uuids().map(lambda u: "-".join(u.hex[i:i + 3] for i in range(0, 32, 3))),
    st.text(max_size=40),
    st.none()), min_size=1, max_size=20))
def test_canonical_token_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.c for r in df.select(tokens.canonical(F.col("t")).alias("c")).collect()]
    assert got == [_canonical_py(v) for v in values]


def test_canonical_tokens_map_to_themselves(spark):
    canon = [str(uuid.uuid4()) for _ in range(20)]
    df = spark.createDataFrame([(c,) for c in canon], "t string")
    assert [r.c for r in df.select(tokens.canonical(F.col("t")).alias("c")).collect()] == canon


def test_payload_fields_keep_json_types_apart(spark):
    rows = [  # made-up request bodies for the test
        ('{"k": "5"}', "5", None), ('{"k": 5}', None, 5.0), ('{"k": null}', None, None),
        ('{"K": "x"}', None, None), ('', None, None), ('{"k": "a"', None, None),
        ('["k"]', None, None), ('{"k": 19.99}', None, 19.99), ('{"k": true}', None, None),
        ('{"k": " spaced "}', " spaced ", None), ('{"k": 1e7}', None, 1e7),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "p string")
    doc = J.parse(F.col("p"))
    got = [(r.s, r.n) for r in df.select(J.string_value(doc, "k").alias("s"),
                                         J.number_value(doc, "k").alias("n")).collect()]
    assert got == [(r[1], r[2]) for r in rows]


def test_decimal_text_rule(spark):
    texts = ["12.50", "-5", "+3", ".5", "7.", "abc", "1e3", " 12.5", "", "1.2.3", "0"]
    want = [12.5, -5.0, 3.0, 0.5, 7.0, None, None, None, None, None, 0.0]
    df = spark.createDataFrame([(f'{{"price": "{t}"}}',) for t in texts], "p string")
    got = [r.v for r in df.select(J.decimal_value(J.parse(F.col("p")), "price").alias("v"))
           .collect()]
    assert got == want


@settings(max_examples=15, deadline=None)
@given(ids_=st.lists(st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)), max_size=40),
       parts=st.integers(1, 12))
def test_range_reads_keep_every_row_once(spark, ids_, parts):
    rows = [(v, f"login{i}") for i, v in enumerate(ids_)]
    table = spark.createDataFrame(rows, "user_id bigint, user_login string")
    split = read_in_ranges(table, "user_id", parts)
    assert sorted(split.collect(), key=str) == sorted(table.collect(), key=str)
    assert split.rdd.getNumPartitions() <= max(parts, 1)
