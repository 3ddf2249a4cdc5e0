"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.jobs.common import write_once


def lookup_each(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``found``, which was aggregated to one row for each whole-number ``key``.

    Joined by the key itself, all rows of a hot key would stay in the task that
    aggregated it.  By an expression of the key both sides are shuffled for the
    join, and adaptive execution can split what is hot.
    """
    other = found.withColumnRenamed(key, f"{key}_found")
    return rows.join(other, F.col(key) == F.col(f"{key}_found").bitwiseXOR(F.lit(0))).drop(f"{key}_found")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` with columns ``a``, ``b``.

    The component is its smallest node.  Links are rewritten towards the
    smallest neighbour, first of larger nodes and then of smaller ones, until
    each component is a star; a chain of n links takes about log n turns.  No
    node's neighbours are ever gathered: both steps are a minimum per node and
    a join that splits large groups.  The links of each turn are stored in the shared folder.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b"), F.col("a")))

    def settle(edges: DataFrame) -> tuple[DataFrame, tuple]:
        stored = write_once(edges.distinct(), "components")
        state = stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                           F.count_if(F.col("a") <= F.col("b"))).first()
        return stored, tuple(state)

    # From here on a is the larger end of a link.
    edges, state = settle(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        near = both(edges)
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = (lookup_each(near.where("b > a"), least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        pulled = lookup_each(edges, least, "a")
        edges, after = settle(
            pulled.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
            .union(least.select("a", F.col("m").alias("b"))))
        if after == state:
            break
        state = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b"), F.col("b")).distinct()))
