"""The prefix tree against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from souk.llm.prefix_tree import build_prefix_tree, id_digests

SCHEMA = "conv_id long, turn long, role string, text string, node string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]


def plain_tree(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for prefix, own in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = sum(not any(len(q) > len(p) and q[:len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.add((min(own), len(prefix), parent, len(own), len(children), leaves, saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found_tree(turns, conversations=None, **options) -> set[tuple]:
    tree = build_prefix_tree(turns, conversations, **options)
    nothing = hashlib.sha256().hexdigest()
    rows = (tree.nodes.join(id_digests(tree.ends), "node", "left")
            .select(*COLUMNS, F.coalesce("ids_sha256", F.lit(nothing))).collect())
    assert len(set(rows)) == len(rows)
    return set(map(tuple, rows))


def made_up_conversations() -> dict[int, list[tuple]]:
    """Made-up turns: few different ones, so many beginnings are shared, and a third are copies."""
    rnd = random.Random(11)
    turn = lambda: (rnd.choice(["user", "assistant", ""]), rnd.choice(["", "é", "hello", "why?"]))
    conversations = {i: [turn() for _ in range(rnd.randint(0, 11))] for i in range(0, 400, 2)}
    common = [turn() for _ in range(6)]
    return conversations | {i: list(common) for i in range(1, 200, 2)} | {900: common + [turn()] * 40}


@pytest.mark.parametrize("block_turns", [1, 4])
def test_tree_equals_one_built_turn_by_turn(spark, block_turns):
    conversations = made_up_conversations()
    # The first turn has no number, and an empty role or text may be null; `node` is a column of the user's.
    rows = [(c, None if i == 0 else i * 3, role or None, text or None, "x")
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    assert found_tree(turns, ids, block_turns=block_turns) == plain_tree(conversations)


def test_tree_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert found_tree(empty) == set()
    alone = spark.createDataFrame([(5,)], "conv_id long")
    assert found_tree(empty, alone) == plain_tree({5: []})


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "again", "x")] * 3 + [(2, 0, "user", "again", "x")]
    again = ("user", "again")
    assert found_tree(spark.createDataFrame(rows, SCHEMA)) == plain_tree({1: [again] * 3, 2: [again]})
