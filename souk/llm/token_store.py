"""Token ids of documents in raw binary files with keyed access.

The store is a folder.  Each shard has a payload file, nothing but ids as
little-endian unsigned numbers of 16 bits, or 32 for a large vocabulary, and an
index file: a minimal perfect hash from document keys to places in the payload.
Shards hold consecutive ranges of keys in ascending order.  A manifest, written
last, names the files that count, so what a lost or repeated task left behind is
never read.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.perfect_hash import PerfectHash
from souk.llm.text_encoder import load_encoder
from souk.session import new_work_dir

# Text in one shard; a small table has smaller ones, to keep all cores busy.
BYTES_PER_SHARD = 64 << 20
END_ID = 0
_LOWEST = -(1 << 63)
MANIFEST = "first_key long, last_key long, documents long, tokens long, name string"


@dataclass
class TokenStore:
    """A written store; ``shards`` has one row of the manifest per shard, in order."""

    spark: SparkSession
    folder: str
    shards: list

    @classmethod
    def write(cls, docs: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text",
              bytes_per_shard: int = BYTES_PER_SHARD, folder: str | None = None) -> TokenStore:
        """Encode every whole text and write it in ascending order of ``key``.

        ``key`` is a whole number; a null key counts as the lowest one.  A null
        text is an empty one: only the end id.  Documents that share a key lie
        side by side and are read together.
        """
        spark = docs.sparkSession
        folder = folder or new_work_dir(spark, "token-store")

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder, store = load_encoder(tokenizer_file), _open_folder(folder)
            width = encoder.width
            name = uuid.uuid4().hex
            keys, lengths = [], []
            out = None
            for batch in batches:
                if not batch.num_rows:
                    continue
                if out is None:
                    out = store.open_output_stream(f"{name}.ids")
                keys.append(batch.column("key").to_numpy())
                for ids in encoder.encode(batch.column("text")):
                    out.write(ids + END_ID.to_bytes(width, "little"))
                    lengths.append(len(ids) // width + 1)
            if out is None:
                return
            out.close()
            keys = np.concatenate(keys)
            distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
            ends = np.cumsum(lengths)
            index = PerfectHash.build(distinct)
            slots = index.slots(distinct)
            first_of, count_of = np.empty_like(first), np.empty_like(count)
            first_of[slots], count_of[slots] = first, count
            held = io.BytesIO()
            np.savez(held, sizes=index.sizes, words=index.words, fingerprints=index.fingerprints,
                     first=first_of, count=count_of, ends=ends, width=width)
            with store.open_output_stream(f"{name}.index") as file:
                file.write(held.getvalue())
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(keys[0])]), pa.array([int(keys[-1])]), pa.array([len(keys)]),
                 pa.array([int(ends[-1])]), pa.array([name])],
                names=["first_key", "last_key", "documents", "tokens", "name"])

        keyed = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_LOWEST)).alias("key"),
                            F.col(text).alias("text"))
        size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
        cores = spark.sparkContext.defaultParallelism
        parts = max(1, -(-size // bytes_per_shard), min(2 * cores, size >> 20))
        manifest = f"{folder}/manifest"
        (keyed.repartitionByRange(parts, "key").sortWithinPartitions("key")
         .mapInArrow(write_shard, MANIFEST).write.parquet(manifest))
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """A store that was written before; the driver reads one row per shard."""
        rows = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").collect()
        return cls(spark, folder, sorted(rows, key=lambda r: r.first_key))

    def read(self, keys: DataFrame) -> DataFrame:
        """``key``, ``start``, ``n_tokens`` and ``ids`` of the documents with these keys.

        ``keys`` has one column; each of its distinct values is looked up
        once.  ``ids`` holds 32-bit numbers, whatever the files hold, and
        ``start`` counts the ids of all documents before this one.  A
        key that the store does not hold gives no row.
        """
        column = keys.columns[0]
        folder, names = self.folder, [s.name for s in self.shards]
        firsts = np.array([s.first_key for s in self.shards], dtype=np.int64)
        tokens = np.array([s.tokens for s in self.shards], dtype=np.int64)
        before = np.cumsum(tokens) - tokens
        schema = "key long, start long, n_tokens long, ids binary"

        @F.arrow_udf("int")
        def shard_of(column: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(firsts, column.to_numpy(), "right") - 1, pa.int32())

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, opened = _open_folder(folder), (-1, None, None, None)
            for batch in batches:
                shards = batch.column("shard").to_numpy()
                wanted = batch.column("key").to_numpy()
                for shard in np.unique(shards).tolist():
                    if shard < 0:
                        continue
                    if opened[0] != shard:
                        with store.open_input_file(f"{names[shard]}.index") as file:
                            held = np.load(io.BytesIO(file.read()))
                            index = {n: held[n] for n in held.files}
                        opened = (shard, index, PerfectHash(index["sizes"], index["words"],
                                                            index["fingerprints"]),
                                  store.open_input_file(f"{names[shard]}.ids"))
                    _, index, places, payload = opened
                    own = wanted[shards == shard]
                    slots = places.slots(own)
                    own, slots = own[slots >= 0], slots[slots >= 0]
                    count = index["count"][slots]
                    at = np.repeat(index["first"][slots] - (np.cumsum(count) - count), count) + np.arange(count.sum())
                    ends, own, width = index["ends"][at], np.repeat(own, count), int(index["width"])
                    starts = np.where(at > 0, index["ends"][at - 1], 0)
                    for a in range(0, len(own), 512):
                        part = slice(a, a + 512)
                        ids = [np.frombuffer(payload.read_at(width * int(e - s), width * int(s)),
                                             f"<u{width}").astype("<u4").tobytes()
                               for s, e in zip(starts[part], ends[part])]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own[part]), pa.array(starts[part] + before[shard]),
                             pa.array(ends[part] - starts[part]), pa.array(ids, pa.binary())],
                            names=["key", "start", "n_tokens", "ids"])

        if not self.shards:
            return self.spark.createDataFrame([], schema)
        wanted = (keys.select(F.coalesce(F.col(column).cast("long"), F.lit(_LOWEST)).alias("key"))
                  .distinct().withColumn("shard", shard_of("key")))
        return (wanted.repartition(len(names), "shard").sortWithinPartitions("shard", "key")
                .mapInArrow(look_up, schema))


def _open_folder(folder: str) -> fs.FileSystem:
    """The store's folder in whatever file system its address names."""
    system, path = fs.FileSystem.from_uri(folder if re.match(r"[\w+.-]+:", folder) else f"file://{folder}")
    system.create_dir(path, recursive=True)
    return fs.SubTreeFileSystem(path, system)
