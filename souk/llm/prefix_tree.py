"""The tree of shared beginnings of conversations.

Two conversations share a node for each turn up to which they are equal.  The
tree is built block by block: conversations are first grouped by the digest of
all turns up to the end of a block, so copies cost one comparison for several
turns.  Only where several blocks follow the same beginning are their turns
looked at one by one, to find where they part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.jobs.common import write_once

BLOCK_TURNS = 4
# Ids that are joined into one text before a node's digest is taken.
_IDS_TOGETHER = 65_536
# A node is known by its depth and a 128-bit digest of the turns up to it.
_NODE = "struct<depth: int, hi: bigint, lo: bigint>"


def _root() -> Column:
    return F.struct(*[F.lit(0).alias(c) for c in ("depth", "hi", "lo")]).cast(_NODE)


@dataclass
class PrefixTree:
    """``nodes`` has one row for each shared beginning, ``ends`` one for each conversation.

    Columns of ``nodes``: ``node``, ``parent`` (null for the root), ``depth``,
    ``conv_id`` and ``n_convs`` (smallest id and number of the conversations that
    begin so), ``text_bytes`` (of the last turn), ``parent_conv_id``, ``n_children``,
    ``n_leaves`` (childless nodes below or at this one) and ``saved_bytes``
    (over the same nodes, text that storing each node once saves).
    ``ends`` has ``conv_id`` and the ``node`` of its last turn.
    """

    nodes: DataFrame
    ends: DataFrame


def _paths(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``node``, ``parent`` and ``text_bytes`` of every turn.

    A node's digest is the exclusive-or of the hashes of its turns, each with its
    position, so it grows by one step for each turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("one"),
        F.xxhash64(F.lit(2), role, text).alias("two"), F.octet_length(text).alias("text_bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "one", "two")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (hashed.withColumn("depth", F.row_number().over(order))
              .withColumns({"hi": F.xxhash64("depth", "one"), "lo": F.xxhash64("depth", "two")}))
    digests = placed.select("conv_id", "depth", "text_bytes", "hi", "lo",
                            F.expr("bit_xor(hi)").over(so_far).alias("all_hi"),
                            F.expr("bit_xor(lo)").over(so_far).alias("all_lo"))
    node = F.struct("depth", F.col("all_hi").alias("hi"), F.col("all_lo").alias("lo"))
    before = F.struct((F.col("depth") - 1).alias("depth"), F.col("all_hi").bitwiseXOR(F.col("hi")).alias("hi"),
                      F.col("all_lo").bitwiseXOR(F.col("lo")).alias("lo"))
    return digests.select("conv_id", node.alias("node"), before.alias("parent"), "text_bytes")


def _shared_turns(paths: DataFrame, block_turns: int) -> DataFrame:
    """One row for each distinct beginning: ``node``, ``parent``, ``text_bytes``, ``conv_id``, ``n_convs``."""
    turn = F.struct("node", "parent", "text_bytes")
    block = F.floor((F.col("node.depth") - 1) / block_turns)
    of_one = (paths.groupBy("conv_id", block.alias("block"))
              .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    blocks = write_once(
        of_one.groupBy(F.element_at("turns", -1)["node"].alias("end"))
        .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")),
        "conversation-blocks")
    following = F.struct("end", "n_convs", "conv_id", "turns")
    alone = (blocks.groupBy(F.col("turns")[0]["parent"].alias("start"))
             .agg(F.count("*").alias("siblings"), F.first(following).alias("block"))
             .where("siblings = 1").select("block.*"))
    parting = (blocks.join(alone.select("end"), "end", "left_anti")
               .select("n_convs", "conv_id", F.inline("turns")).groupBy("node")
               .agg(F.first("parent").alias("parent"), F.first("text_bytes").alias("text_bytes"),
                    F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")))
    columns = ["node", "parent", "text_bytes", "conv_id", "n_convs"]
    return alone.select("n_convs", "conv_id", F.inline("turns")).select(columns).union(parting.select(columns))


def _below(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_bytes`` of each ``node``, over all that lies below or at it.

    The smallest conversation of a node is also that of the rest of its own path.
    So each node belongs to one conversation, whose sums are handed to the nodes
    above along that path: no level waits for another.
    """
    saved = (F.col("n_convs") - 1) * F.col("text_bytes")
    own = nodes.select("node", "conv_id", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       saved.alias("saved_bytes"))
    rest = (Window.partitionBy("conv_id").orderBy(F.desc("node.depth"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sums = ["n_leaves", "saved_bytes"]
    at_own = own.select("node", *[F.sum(c).over(rest).alias(c) for c in sums])
    owners = (own.groupBy("conv_id").agg(F.min("node.depth").alias("top"), *[F.sum(c).alias(c) for c in sums])
              .where("top > 0"))
    above = paths.join(owners, "conv_id").where("node.depth < top").select("node", *sums)
    at_root = owners.select(_root().alias("node"), *sums)
    return at_own.union(above).union(at_root).groupBy("node").agg(*[F.sum(c).alias(c) for c in sums])


def build_prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, *,
                      block_turns: int = BLOCK_TURNS) -> PrefixTree:
    """The tree of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken in order of ``turn``, a null first; equal ones in an order
    that their contents fix.  A null role or text is an empty one, a row
    without ``conv_id`` doesn't count.  ``conversations`` may list further
    ids in ``conv_id``: conversations without a turn, which end at the root.
    Without any conversation the tree has no node.
    """
    paths = write_once(_paths(turns), "conversation-paths")
    ended = paths.groupBy("conv_id").agg(F.max("node").alias("node"))
    if conversations is not None:
        every = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
        ended = (ended.join(every, "conv_id", "full")
                 .select("conv_id", F.coalesce("node", _root()).alias("node")))
    ends = write_once(ended, "conversation-ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    shared = write_once(
        _shared_turns(paths, block_turns).union(root.select(
            _root(), F.lit(None).cast(_NODE), F.lit(0), "conv_id", "n_convs")), "conversation-nodes")
    children = (shared.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
                .agg(F.count("*").alias("n_children")))
    nodes = write_once(shared.join(children, "node", "left")
                       .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "conversation-children")
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    complete = (nodes.join(parents, "parent", "left").join(_below(nodes, paths), "node")
                .withColumn("depth", F.col("node.depth")))
    return PrefixTree(complete, ends)


def id_digests(ends: DataFrame) -> DataFrame:
    """``ids_sha256`` of each ``node``: the digest of its conversation ids, ascending, joined by commas.

    Ids are joined into texts of bounded size all over the cluster; a task
    then hashes a node's texts one after another and never holds them all.
    """
    together = F.floor(F.col("conv_id") / _IDS_TOGETHER)
    joined = (ends.groupBy("node", together.alias("part"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
              .select("node.*", "part", "ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(("depth", "hi", "lo"), current)) | {
                "ids_sha256": state.hexdigest()}], schema=schema)

        schema = pa.schema([("depth", pa.int32()), ("hi", pa.int64()), ("lo", pa.int64()),
                            ("ids_sha256", pa.string())])
        for batch in batches:
            for depth, hi, lo, ids in zip(*[batch.column(c).to_pylist() for c in ("depth", "hi", "lo", "ids")]):
                if (depth, hi, lo) != current:
                    if current:
                        yield row()
                    current, state = (depth, hi, lo), hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
        if current:
            yield row()

    return (joined.repartition("depth", "hi", "lo").sortWithinPartitions("depth", "hi", "lo", "part")
            .mapInArrow(digest, "depth int, hi long, lo long, ids_sha256 string")
            .select(F.struct("depth", "hi", "lo").cast(_NODE).alias("node"), "ids_sha256"))
