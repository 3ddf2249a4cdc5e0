"""Sharding, mixing, vector search and the pipeline stages on small tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from souk.llm import entropy_mix, histogram_sort, hnsw, jobs
from tests.llm.conftest import SCHEMA, odd_rows, prose


def placed(df, shards, **options):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return histogram_sort.shard_by_size(df, key=F.col("doc_id"), size=size, shards=shards, **options)


def test_shards_are_sorted_even_and_without_gaps(spark, odd, empty):
    # One key holds a third of all rows.
    rows = spark.range(0, 3000, 1, 5).select(
        F.when(F.col("id") % 3 == 0, F.lit(77)).otherwise(F.col("id") * 7 % 2999).alias("doc_id"),
        F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"), "id")
    got = placed(rows, 6, piece_bytes=4000).collect()
    assert sorted(r.id for r in got) == list(range(3000))
    ordered = sorted(got, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in ordered] == sorted(r.doc_id for r in got)
    sizes = [sum(len(r.text) + 1 for r in got if r.shard == s) for s in range(6)]
    assert max(sizes) - min(sizes) <= 110
    for s in range(6):
        assert [r.slot for r in ordered if r.shard == s] == list(range(sum(r.shard == s for r in got)))
    few = placed(odd, 4)
    assert few.count() == len(odd_rows()) and set(few.columns) == set(odd.columns) | {"slot"}
    assert placed(empty, 4).count() == 0


def test_mix_meets_its_targets_and_repeats_itself(spark, odd, empty):
    rows = spark.range(0, 6000, 1, 4).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 3 == 1, F.concat(F.lit("s"), F.col("id") % 5))
        .alias("source"), F.repeat(F.lit("w "), (F.col("id") % 97).cast("int")).alias("text"))
    mixed = entropy_mix.mix_sources(rows)
    got = mixed.groupBy("source").agg(F.sum("size"), F.first("source_size"), F.first("target"),
                                      F.sum(F.col("size") * F.col("copies"))).collect()
    total = sum(r[1] for r in got)
    assert sum(r[3] for r in got) == pytest.approx(1.5 * total)
    for r in got:
        assert r[1] == r[2] and r[3] <= 2 * r[1] + 1e-6 and abs(r[4] - r[3]) <= max(97, 0.005 * r[3])
    assert mixed.where("copies > 2").count() == 0
    again = entropy_mix.mix_sources(rows.repartition(7))
    assert sorted(mixed.select("doc_id", "copies").collect()) == sorted(again.select("doc_id", "copies").collect())
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()
    assert entropy_mix.mix_sources(odd).count() == len(odd_rows())
    assert entropy_mix.mix_sources(empty).count() == 0


def test_targets_by_weight_with_ceilings():
    sources = [entropy_mix.Source(n, s, 1, 1.0) for n, s in ((None, 100), ("b", 100), ("a", 10), ("é", 100))]
    entropy_mix.set_targets(sources)
    assert [s.name for s in sources] == ["a", "b", "é", None]
    # 465 words: a is full at 20 and null at 200; b and é share the other 245 as 2 to 1.
    assert [s.target for s in sources] == pytest.approx([20, 245 * 2 / 3, 245 / 3, 200])


def test_vector_search_finds_the_nearest(spark, empty):
    rnd = np.random.default_rng(2)
    points = rnd.normal(size=(3000, 24))
    points[100:1100] = points[100]                       # a third of all vectors are equal
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] + [1.0] * 23),
           (5004, [float("inf")] * 24), (5005, []), (None, [1.0] * 24), (5006, [1.0, 2.0]), (5007, [2.0, 1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    index = hnsw.build_index(frame, shard_vectors=800)
    asked = frame.where("vec_id % 50 = 0 OR vec_id >= 5000")
    found = {}
    for r in hnsw.nearest(index, asked, 5).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        scores = unit @ unit[q]
        best = [i for i in np.lexsort((np.arange(3000), -np.round(scores, 12))) if i != q][:5]
        got = [v for _, v, _ in sorted(found[q])]
        hits += len(set(best) & set(got))
        assert all(abs(s - scores[v]) < 1e-12 for _, v, s in found[q])
    assert hits >= 0.9 * 5 * 60
    assert [v for _, v, _ in sorted(found[100])] == [101, 102, 103, 104, 105]
    assert set(found) - set(range(3000)) == {5006, 5007} and [x[1] for x in found[5006]] == [5007]
    nothing = frame.limit(0)
    # However the queries are dealt out, they find the same.
    rows = lambda found: sorted(map(tuple, found.collect()))
    assert rows(hnsw.nearest(index, asked, 5, query_block=7)) == rows(hnsw.nearest(index, asked, 5))
    assert hnsw.nearest(hnsw.build_index(nothing), asked, 5).count() == 0
    assert hnsw.nearest(index, nothing, 5).count() == 0


STAGES = [jobs.keep_good_quality, jobs.drop_toxic, jobs.drop_near_duplicates, jobs.repeat_to_weights,
          jobs.encode_documents]


@pytest.mark.parametrize("stage", STAGES, ids=[s.__name__ for s in STAGES])
def test_stages_bear_odd_and_empty_tables(spark, odd, empty, small_dir, stage):
    for docs in (odd, empty):
        out = stage(spark, docs, small_dir)
        if stage is not jobs.encode_documents:
            assert out.columns == docs.columns
        assert out.count() <= 2 * len(odd_rows())


@pytest.mark.parametrize("name", ["size", "Size", "kept", "Kept", "copies", "fertility", "mix_dice"])
def test_stages_keep_the_users_own_columns(spark, small_dir, name):
    rows = [(i, prose(i), None, "a", f"own {i}") for i in range(12)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {name} string")
    for stage in (jobs.keep_good_quality, jobs.drop_near_duplicates, jobs.repeat_to_weights):
        out = stage(spark, docs, small_dir)
        found = out.collect()
        assert out.columns == docs.columns and found
        assert set(map(tuple, found)) <= set(rows)


def test_one_document_of_each_group_stays(spark, small_dir):
    rows = [(i, prose(i // 5) + " x" * (i % 2), None, None, None, None, None) for i in range(20)]
    docs = spark.createDataFrame(rows + rows[:1], SCHEMA)
    kept = jobs.drop_near_duplicates(spark, docs, small_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 5, 10, 15]


def test_distinct_texts_stay_whatever_their_ids(spark, small_dir):
    # Two texts under one id, a copy of the second under another, and copies without an id.
    rows = [(1, prose(1)), (1, prose(2)), (2, prose(2)), (None, prose(1)), (None, prose(3)), (None, prose(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = jobs.drop_near_duplicates(spark, docs, small_dir).collect()
    assert {tuple(r) for r in kept} == {(1, prose(1)), (1, prose(2)), (None, prose(3))} and len(kept) == 3


def test_encoded_documents_decode_to_their_text(spark, odd, small_dir):
    coded = jobs.encode_documents(spark, odd, small_dir).collect()
    assert (sorted(r.decoded_sha256 for r in coded)
            == sorted(hashlib.sha256((r[1] or "").encode()).hexdigest() for r in odd_rows()))
