"""Approximate nearest neighbours with one navigable small-world graph per shard.

Vectors are dealt into shards of bounded size.  Each shard gets a hierarchical
navigable small-world graph, stored as flat neighbour arrays; queries visit
every shard and the shard results are merged.  Scores of what the graphs find
are exact cosines in double precision.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.jobs.common import write_once

SHARD_VECTORS = 16_384
LINKS = 16           # neighbours kept on upper levels; twice as many on the lowest
CANDIDATES = 64      # nearest earlier vectors considered when a vector is linked
BEAM = 128           # vectors kept in view while searching
QUERY_BLOCK = 16_384  # queries for which a task loads a shard
_BLOCK = 512


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safe for very large and very small ones."""
    wide = vectors.astype(np.float64)
    wide = wide / np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


class SmallWorldGraph:
    """Flat arrays: ``links[level][node]`` lists neighbours, padded with -1."""

    def __init__(self, points: np.ndarray, links: list[np.ndarray], entry: int):
        self.points, self.links, self.entry = points, links, entry

    @classmethod
    def build(cls, points: np.ndarray) -> SmallWorldGraph:
        """Link each point to near ones among those before it, level by level.

        Levels thin out at random by a factor of ``LINKS``.  The candidates of
        a block of points come from one matrix product.
        """
        count = len(points)
        draws = np.random.default_rng(count).random(count)
        levels = np.minimum((-np.log(np.maximum(draws, 1e-300)) / np.log(LINKS)).astype(int), 8)
        levels[0] = levels.max()
        links = []
        for level in range(int(levels[0]) + 1):
            most = LINKS * (2 if level == 0 else 1)
            held: list[list[int]] = [[] for _ in range(count)]
            members = np.flatnonzero(levels >= level)
            own = points[members]
            for start in range(0, len(members), _BLOCK):
                stop = min(start + _BLOCK, len(members))
                near = own[start:stop] @ own[:stop].T
                near[np.arange(stop)[None, :] >= np.arange(start, stop)[:, None]] = -2.0
                width = min(CANDIDATES, stop)
                best = np.argpartition(near, stop - width, axis=1)[:, stop - width:]
                for row, found in enumerate(best):
                    node = int(members[start + row])
                    found = found[found < start + row]
                    for other in cls._spread(points, node, members[found], most // 2):
                        held[node].append(other)
                        held[other].append(node)
                        if len(held[other]) > 2 * most:
                            held[other] = cls._spread(points, other, np.array(held[other]), most)
            flat = np.full((count, most), -1, dtype=np.int32)
            for node in members.tolist():
                own_links = held[node]
                if len(own_links) > most:
                    own_links = cls._spread(points, node, np.array(own_links), most)
                flat[node, :len(own_links)] = own_links
            links.append(flat)
        return cls(points, links, 0)

    @staticmethod
    def _spread(points: np.ndarray, node: int, others: np.ndarray, most: int) -> list[int]:
        """The nearest of ``others``, passing over those nearer to one already chosen.

        Those passed over fill the places that are left.
        """
        if not len(others):
            return []
        near = points[others] @ points[node]
        order = np.argsort(-near, kind="stable")
        others, near = others[order], near[order]
        between = points[others] @ points[others].T
        covered = np.zeros(len(others), dtype=bool)
        chosen = []
        for i in range(len(others)):
            if not covered[i]:
                chosen.append(i)
                if len(chosen) == most:
                    break
                covered |= between[i] > near
        if len(chosen) < most:
            rest = np.setdiff1d(np.arange(len(others)), chosen)[:most - len(chosen)]
            chosen.extend(rest.tolist())
        return others[chosen].tolist()

    def search(self, query: np.ndarray, beam: int = BEAM) -> list[int]:
        """Nodes near a query, in no particular order; at most ``beam``."""
        node = self.entry
        best = float(self.points[node] @ query)
        for links in self.links[:0:-1]:
            while True:
                around = links[node]
                around = around[around >= 0]
                if not len(around):
                    break
                near = self.points[around] @ query
                top = int(near.argmax())
                if near[top] <= best:
                    break
                node, best = int(around[top]), float(near[top])
        links = self.links[0]
        seen = np.zeros(len(self.points), dtype=bool)
        seen[node] = True
        waiting, kept = [(-best, node)], [(best, node)]
        while waiting:
            far, node = heapq.heappop(waiting)
            if len(kept) == beam and -far < kept[0][0]:
                break
            around = links[node]
            around = around[around >= 0]
            around = around[~seen[around]]
            if not len(around):
                continue
            seen[around] = True
            near = self.points[around] @ query
            for value, other in zip(near.tolist(), around.tolist()):
                if len(kept) < beam:
                    heapq.heappush(kept, (value, other))
                elif value > kept[0][0]:
                    heapq.heapreplace(kept, (value, other))
                else:
                    continue
                heapq.heappush(waiting, (-value, other))
        return [node for _, node in kept]


INDEX = ("dims int, shard int, ids binary, first binary, vectors binary, links array<binary>,"
         " entry int")


def _index_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Equal vectors become one node that lists their ids in ascending order."""
    rows = rows.sort_values("id", kind="stable")
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    ids = rows["id"].to_numpy(dtype=np.int64)
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    node = node.ravel()
    order = np.argsort(node, kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(node))])
    graph = SmallWorldGraph.build(_directions(distinct).astype(np.float32))
    return pd.DataFrame({
        "dims": [key[0]], "shard": [key[1]], "ids": [ids[order].tobytes()],
        "first": [first.astype(np.int64).tobytes()], "vectors": [distinct.tobytes()],
        "links": [[x.tobytes() for x in graph.links]], "entry": [graph.entry]})


def build_index(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding",
                shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """A stored index of every usable vector: one row per shard, see :data:`INDEX`.

    Vectors of different lengths are indexed apart.  Shards are picked by a
    hash of the id, so equal vectors and close ones spread evenly.
    """
    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & usable(F.col("vector")))
            .withColumn("dims", F.size("vector")))
    parts = {r.dims: -(-r.n // shard_vectors) for r in rows.groupBy("dims").agg(F.count("*").alias("n")).collect()}
    if not parts:
        return vectors.sparkSession.createDataFrame([], INDEX)
    shards = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])[F.col("dims")]
    return write_once(rows.withColumn("shard", F.pmod(F.xxhash64("id"), shards).cast("int"))
                      .groupBy("dims", "shard").applyInPandas(_index_shard, INDEX), "vector-index")


def nearest(index: DataFrame, queries: DataFrame, k: int, *, key: str = "vec_id",
            vector: str = "embedding", beam: int = BEAM, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` nearest indexed vectors found for each query, by cosine.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores go to the smaller id.  A query never finds its own id.  Every query
    visits every shard of its length; a task loads one shard for about
    ``query_block`` queries.  Unusable queries give no row.
    """
    asked = (queries.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
             .where(F.col("id").isNotNull() & usable(F.col("vector")))
             .withColumn("dims", F.size("vector")))
    shards = {r.dims: r.shards for r in
              index.groupBy("dims").agg(F.collect_list("shard").alias("shards")).collect()}
    blocks = {r.dims: -(-r.n // query_block) for r in
              asked.groupBy("dims").agg(F.count("*").alias("n")).collect() if r.dims in shards}
    if not blocks:
        return index.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def of_dims(values: dict) -> Column:
        return F.create_map(*[x for dims in blocks for x in (F.lit(dims), F.lit(values[dims]))])[F.col("dims")]

    def search(_: tuple, asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search_shard(shard.iloc[0], asked, k, beam)

    group = ["dims", "shard", "block"]
    travelling = (asked.withColumn("block", F.pmod(F.xxhash64("id"), of_dims(blocks)).cast("int"))
                  .withColumn("shard", F.explode(of_dims(shards))))
    loaded = index.withColumn("block", F.explode(F.sequence(F.lit(0), of_dims(blocks) - 1)))
    found = (travelling.groupBy(*group).cogroup(loaded.groupBy(*group))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_shard(shard: pd.Series, asked: pd.DataFrame, k: int, beam: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of one shard for each of the queries ``asked``."""
    vectors = np.frombuffer(shard["vectors"]).reshape(-1, shard["dims"])
    points = _directions(vectors)
    ids, first = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["first"], np.int64)
    links = [np.frombuffer(x, np.int32).reshape(len(vectors), -1) for x in shard["links"]]
    graph = SmallWorldGraph(points.astype(np.float32), links, shard["entry"])
    out = []
    for query, direction in zip(asked["id"].tolist(), _directions(np.stack(asked["vector"].to_numpy()))):
        nodes = np.array(graph.search(direction.astype(np.float32), beam))
        scores = np.clip(points[nodes] @ direction, -1.0, 1.0)
        found = []
        for node, score in zip(nodes.tolist(), scores.tolist()):
            # More than k+1 equal vectors can't all be among the nearest k.
            found.extend((query, i, score) for i in ids[first[node]:first[node + 1]][:k + 1].tolist()
                         if i != query)
        out.extend(heapq.nsmallest(k, found, key=lambda x: (-x[2], x[1])))
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])
