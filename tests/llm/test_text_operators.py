"""Text operators against the libraries and brute force they must agree with."""

from __future__ import annotations

import base64
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from souk.llm import (fertility, language_id, license_scan, rank_queue_bpe, simhash, toxicity)
from souk.llm.chunks import blank_chunks
from souk.llm.components import connected_components, lookup_each
from souk.llm.perfect_hash import PerfectHash
from souk.llm.token_store import TokenStore
from tests.llm.conftest import odd_rows, prose

TEXTS = [r[1] for r in odd_rows()]


def keyed(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


def test_rank_queue_encodes_like_tiktoken(spark, odd, empty, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    own = rank_queue_bpe.load_encoding(path)
    library = tiktoken.Encoding("own", pat_str=rank_queue_bpe.SPLIT_PATTERN,
                                mergeable_ranks=own.ranks, special_tokens={})
    want = lambda t: np.array(library.encode_ordinary(t or ""), "<u4").tobytes()
    ids = odd.select("text", rank_queue_bpe.token_ids(F.col("text"), path).alias("ids"))
    back = ids.withColumn("back", rank_queue_bpe.decoded_bytes(F.col("ids"), path)).collect()
    assert len(back) == len(TEXTS)
    for r in back:
        assert bytes(r.ids) == want(r.text) and bytes(r.back) == (r.text or "").encode()
    both = odd.select("text", rank_queue_bpe.round_trip(F.col("text"), path).alias("coded")).collect()
    assert all((bytes(r.coded.ids), bytes(r.coded.decoded)) == (want(r.text), (r.text or "").encode())
               for r in both)
    rnd = random.Random(5)
    mixed = ["".join(rnd.choice("ab  \n\té　\x85\x1c!'s9中x") for _ in range(rnd.randint(0, 40)))
             for _ in range(500)]
    assert list(own.encode(mixed)) == [want(t) for t in mixed]
    assert all("".join(blank_chunks(t)) == t for t in mixed)
    repeated = "ab" * 3000 + "a" * 3000
    assert own.merge(repeated.encode()) == library.encode_ordinary(repeated)
    assert empty.select(rank_queue_bpe.token_ids(F.col("text"), path)).count() == 0


def test_token_store_reads_back_what_the_library_encodes(spark, odd, empty, vocabularies):
    from tokenizers import Tokenizer
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    store = TokenStore.write(odd, path, bytes_per_shard=50_000)
    assert len(store.shards) > 1
    got = store.read(odd.select("doc_id")).collect()
    rows = sorted(((-(1 << 63) if r[0] is None else r[0]), r[1] or "") for r in odd_rows())
    ids = [np.array(library.encode(t, add_special_tokens=False).ids + [0], "<u4") for _, t in rows]
    ends = np.cumsum([len(i) for i in ids]).tolist()
    assert sorted((r.key, r.start, r.n_tokens, bytes(r.ids)) for r in got) == sorted(
        (k, e - len(i), len(i), i.tobytes()) for (k, _), i, e in zip(rows, ids, ends))
    assert store.read(spark.createDataFrame([(999,), (-5,)], "k long")).count() == 0
    assert TokenStore.write(empty, path).read(odd.select("doc_id")).count() == 0


def test_perfect_hash_is_minimal_and_knows_strangers():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 50_000))
    index = PerfectHash.build(keys)
    assert sorted(index.slots(keys).tolist()) == list(range(len(keys)))
    strangers = np.setdiff1d(np.arange(20_000), keys)
    assert (index.slots(strangers) == -1).all()
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([3, 3]))


def plain_fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42)
              for i in range(max(1, len(words) - 3))]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def test_near_duplicate_groups_equal_all_pairs(spark, odd, empty):
    rows = odd_rows() + [(100 + i, prose(1) + f" {i}", None, None, None, None, None) for i in range(30)]
    docs = spark.createDataFrame([(r[0], r[1]) for r in rows], "doc_id long, text string")
    prints = [plain_fingerprint(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 4:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
                for g in group}
    got = simhash.near_duplicate_groups(docs).collect()
    assert keyed(tuple(r) for r in got) == keyed(
        (r[0], p, smallest[g]) for r, p, g in zip(rows, prints, group))
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_tiles_link_every_near_pair(spark):
    rnd = np.random.default_rng(3)
    base = rnd.integers(0, 1 << 63, 400).astype(np.uint64)
    flips = np.uint64(1) << rnd.integers(0, 64, (400, 3)).astype(np.uint64)
    every = np.unique(np.concatenate([base, base ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2]]))
    prints = spark.createDataFrame([(int(x),) for x in every.view(np.int64)], "fp long")
    found = connected_components(simhash.near_links(prints, 4, block=128)).collect()
    label = np.arange(len(every))
    for i in range(len(every)):
        for j in np.flatnonzero(np.bitwise_count(every[i] ^ every) <= 4):
            label[label == max(label[i], label[j])] = min(label[i], label[j])
    sizes = Counter(Counter(label.tolist()).values())
    del sizes[1]
    assert Counter(Counter(r.component for r in found).values()) == sizes


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, 1000 + i) for i in range(1, 300)] + [(1001, 1000), (1000, 1000)]
    links = spark.createDataFrame(chain + star, "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(300)}


def test_a_large_group_is_spread_over_several_tasks(spark):
    """A third of all rows have one key; the join with its aggregate splits them."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
               "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {name: spark.conf.get(name) for name in changed}
    links = spark.range(0, 300_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("a"), F.col("id").alias("b"))
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        spread = lookup_each(links, links.groupBy("a").agg(F.min("b").alias("m")), "a").select(
            "a", "b", "m", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    hot = [r for r in spread if r.a == 7]
    assert len(spread) == 300_000 and {r.m for r in hot} == {0}
    assert len({r.task for r in hot}) > 3


def test_license_notices_are_confirmed_by_wording(spark, odd, empty):
    # Made-up documents around public licence notices.
    cases = {"Licensed under the Apache License, Version 2.0.": "Apache-2.0",
             "Licensed under the Apache License, Version 1.1.": None,
             "Released under the MIT License.": "MIT",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
             "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
             "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
             "He lost his driving license in May.": None,
             license_scan.NOTICES[3][1].replace("charge, to", "charge,\nto"): "MIT"}
    rows = [(f"{prose(i)}\n{line}\n{prose(i + 50)}", name) for i, (line, name) in enumerate(cases.items())]
    frame = spark.createDataFrame(rows, "text string, want string")
    for r in frame.withColumn("found", license_scan.license_notices(F.col("text"))).collect():
        assert {f.license for f in r.found} == ({r.want} if r.want else set()), r.text[600:800]
    found = odd.select(license_scan.license_notices(F.col("text")).alias("f"))
    assert found.where("size(f) = 0").count() == len(TEXTS)
    assert empty.select(license_scan.license_notices(F.col("text"))).count() == 0


@pytest.mark.parametrize("name, notice", license_scan.NOTICES)
def test_license_notices_are_found_inside_running_text(name, notice):
    # Made-up prose without line breaks around public licence notices.
    text = f"{prose(1)} İ {notice}, {prose(2)}"
    found = license_scan.NoticeBook().scan(text)
    assert [(f[0], f[1], f[3]) for f in found] == [(name, text.index(notice), 0)]


# Made-up sentences and the openings of public licence texts.
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted"
       " provided that the following conditions are met:\n\n1. Redistributions of source code must retain"
       " the above copyright notice, this list of conditions and the following disclaimer.\n\n2."
       " Redistributions in binary form must reproduce the above copyright notice, this list of conditions"
       " and the following disclaimer in the documentation and/or other materials provided with the"
       " distribution.\n\n{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
       " AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES")
THIRD = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse"
         " or promote products derived from this software without specific prior written permission.\n\n")


@pytest.mark.parametrize("text, name", [
    ("This project is licensed under the MIT License", "MIT"), ("Licensed under the MIT license.", "MIT"),
    ("// SPDX-License-Identifier: MIT", "MIT"), ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("This file is available under the Apache 2.0 license", "Apache-2.0"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
     " hereby granted, provided that the above copyright notice and this permission notice appear in all"
     " copies.", "ISC"),
    (BSD.format(""), "BSD-2-Clause"), (BSD.format(THIRD), "BSD-3-Clause"),
    ("She drove under the license of her father.", None)])
def test_usual_wordings_are_found(text, name):
    found = license_scan.NoticeBook().scan(f"{prose(1)} {text}\n{prose(2)}")
    assert [f[0] for f in found] == ([name] if name else [])


def test_many_license_words_take_little_time():
    began = time.process_time()
    assert license_scan.NoticeBook().scan("license " * 20_000) == []
    # About a second; the bound leaves room for a busy machine.
    assert time.process_time() - began < 10
    assert len(license_scan.NoticeBook().scan("Released under the MIT License. " * 1_000)) == 1_000


def test_every_license_of_a_line_is_found():
    # A made-up document under two licences, which names one of them again.
    text = ("Licensed under the Apache License, Version 2.0 or released under the MIT License. "
            "Licensed under the Apache License, Version 2.0")
    found = license_scan.NoticeBook().scan(text)
    assert [f[:2] for f in found] == [("Apache-2.0", 0), ("MIT", text.index("released")),
                                      ("Apache-2.0", text.rindex("Licensed"))]


def test_license_names_and_versions_must_be_exact():
    # Made-up variants of a public licence notice.
    header = ("under the terms of the GNU {} Public License as published by the Free Software Foundation"
              "{} either version {} of the License, or (at your option) any {} version")
    cases = {("General", ",", "3", "later"): ["GPL-3.0"], ("General", ";", "2", "newer"): ["GPL-2.0"],
             ("Affero General", ",", "3", "later"): ["AGPL-3.0"],
             ("Lesser General", ";", "2.1", "later"): ["LGPL-2.1"],
             ("Lesser General", ",", "3", "newer"): ["LGPL-3.0"],
             ("Library General", ";", "2", "later"): ["LGPL-2.0"],
             ("General", ",", "4", "later"): [], ("Invented General", ",", "3", "later"): []}
    book = license_scan.NoticeBook()
    assert {c: [f[0] for f in book.scan(header.format(*c))] for c in cases} == cases


def test_languages_are_told_apart_on_unseen_texts(spark, odd, empty):
    # Made-up languages: random words over different letters.
    def text(seed, letters):
        rnd = random.Random(seed)
        return " ".join("".join(rnd.choice(letters) for _ in range(4)) for _ in range(30))
    letters = {"aa": "abcdeo", "bb": "eklmno", "cc": "жзиклм"}
    make = lambda start, n: spark.createDataFrame(
        [(i, text(i * 3 + k, x), lang) for i in range(start, start + n)
         for k, (lang, x) in enumerate(letters.items())], "doc_id long, text string, lang string")
    seen = language_id.identify_languages(make(1000, 40), make(0, 60)).collect()
    assert sum(r.language.lang == r.lang for r in seen) >= 0.98 * len(seen)
    assert all(0 <= r.language.score <= 1 for r in seen)
    none = language_id.identify_languages(odd, odd).collect()
    assert len(none) == len(TEXTS)
    assert all((r.language.lang == "und") == (r.text is None or not any(map(str.isalpha, r.text)))
               for r in none)
    assert {r.language.lang for r in language_id.identify_languages(odd, empty).collect()} == {"und"}


def test_toxic_words_are_learned_and_found_in_long_texts(spark, odd, empty):
    # Made-up insults in made-up prose.
    def text(i):
        return prose(i, 80) + (" zubrick grolfen " if i % 4 == 0 else " ") + prose(i + 5000, 80)
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, labels)
    scores = docs.where("doc_id >= 400").withColumn(
        "score", toxicity.toxicity_column(spark, model, F.col("text"))).collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in scores) >= 0.98 * len(scores)
    assert toxicity.toxicity_of(model, prose(9, 60_000) + " zubrick grolfen") > 0.3
    for d, l in ((odd, labels), (odd, labels.limit(0)), (empty, labels)):
        untrained = toxicity.train_toxicity_model(d, l)
        got = odd.select(toxicity.toxicity_column(spark, untrained, F.col("text")).alias("s")).collect()
        assert len(got) == len(TEXTS) and all(0 <= r.s <= 1 for r in got)


def test_rare_toxic_labels_all_train(spark, monkeypatch):
    # Made-up insults in one of thirty made-up texts.
    docs = spark.createDataFrame([(i, prose(i, 60) + " zubrick grolfen" * (i % 30 == 0)) for i in range(1500)],
                                 "doc_id long, text string")
    labels = docs.where("doc_id < 1200").selectExpr("doc_id", "int(doc_id % 30 = 0) AS toxic")
    fit, fitted = toxicity.fit_logistic, []

    def remember(features, toxic, ratios):
        fitted.append((Counter(toxic), fit(features, toxic, ratios)))
        return fitted[-1][1]

    monkeypatch.setattr(toxicity, "fit_logistic", remember)
    model = toxicity.train_toxicity_model(docs, labels, training_texts=200)
    (by_label, (_, bias)), = fitted
    assert by_label == {1: 40, 0: 160}
    assert np.isclose(model.bias, bias + np.log(160 / 1160))
    scores = docs.where("doc_id >= 1200").withColumn(
        "score", toxicity.toxicity_column(spark, model, F.col("text"))).collect()
    assert all((r.score >= toxicity.THRESHOLD) == (r.doc_id % 30 == 0) for r in scores)


def test_copies_do_not_swell_the_training_rows(spark, monkeypatch):
    # Made-up labelled texts, one of which has a thousand copies.
    rows = [(i, prose(i, 30), "xx") for i in range(20)] + [(7, prose(7, 30), "xx")] * 1000
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = []
    for module, trainer in ((language_id, "follow_regularised_leader"), (toxicity, "fit_logistic")):
        train = getattr(module, trainer)
        monkeypatch.setattr(module, trainer, lambda rows, *a, train=train: learned.append(len(rows)) or train(rows, *a))
    language_id.train_language_model(docs)
    toxicity.train_toxicity_model(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic"))
    assert 0 < learned[0] <= 20 and learned[1] == 20


def test_copies_do_not_displace_a_languages_other_texts(spark, monkeypatch):
    # Made-up labelled texts, one of which has a thousand copies.
    rows = [(prose(i, 30), "xx") for i in range(40)] + [(prose(0, 30), "xx")] * 1000
    used = []
    train, fit = language_id.follow_regularised_leader, language_id.fit_temperature
    monkeypatch.setattr(language_id, "follow_regularised_leader",
                        lambda rows, *a: used.append(len(rows)) or train(rows, *a))
    monkeypatch.setattr(language_id, "fit_temperature",
                        lambda margins, labels: used.append(len(labels)) or fit(margins, labels))
    language_id.train_language_model(spark.createDataFrame(rows, "text string, lang string"),
                                     texts_per_language=50)
    assert sum(used) == 40


def test_quality_figures_and_bands(spark, odd, empty, vocabularies):
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    table = fertility.WordTokens(path)
    for text in [t for t in TEXTS if t] + ["a b c a b c d", "a a a a", "x\nx\n \nx"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        got = fertility.measure(text, table)
        assert got[:2] == (len(words), sum(map(len, words))) and got[4] == len(repeated)
    assert fertility.measure("x\nx\n \nx", table)[3] == 2
    judged = fertility.judge_documents(odd.withColumn("kept", F.lit("clash")), path)
    assert judged.count() == len(TEXTS)
    assert judged.where("kept and base_failed").count() == 0
    # Made-up prose in one language, and bytes no vocabulary knows among it.
    strange = "".join(chr(0x12000 + i % 900) + " " * (i % 3 == 0) for i in range(600))
    rows = [(i, prose(i, 200), "xx") for i in range(60)] + [(99, strange, "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in fertility.judge_documents(docs, path, keep_text=False).where("kept").collect()}
    assert kept == set(range(60))
    assert fertility.judge_documents(empty, path).count() == 0


def test_copies_do_not_narrow_a_quality_band(spark, vocabularies):
    # Made-up prose, one text of which has more copies than there are others.
    rows = [(i, prose(i, 55 + i), "xx") for i in range(60)] + [(100 + i, prose(7, 62), "xx") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = fertility.judge_documents(docs, os.path.join(vocabularies, "piece_bpe_32k.model"))
    assert judged.where("kept").count() == len(rows)


def test_token_entropy_by_windows():
    draws = np.random.default_rng(3)
    for count in (1, 2, 49, 50, 51, 100, 777):
        tokens = draws.integers(0, 30, count)
        windows = [tokens[i:i + 50] for i in range(0, count - 49, 50)] or [tokens]
        if count > 50 and count % 50:
            windows.append(tokens[-50:])
        each = [-sum(n / len(w) * np.log2(n / len(w)) for n in Counter(w.tolist()).values()) for w in windows]
        assert np.isclose(fertility.window_entropy(tokens), np.mean(each))


def test_symbol_runs_are_rejected_at_any_length(spark, vocabularies):
    # Made-up prose, and the same with a run of symbols after each word.
    rows = [(i, prose(i, 60 + 40 * i), "xx") for i in range(60)]
    rows += [(100 + i, prose(i, 60 + 400 * i).replace(" ", "&&& "), "xx") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = fertility.judge_documents(docs, os.path.join(vocabularies, "piece_bpe_32k.model"))
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(60))
