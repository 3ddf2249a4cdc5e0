"""The corpus operators as jobs over the tables of a folder.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame with one row
per document, or per query and neighbour.  Jobs that need a public vocabulary
find it in ``tokenizer_dir``, by default the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import (entropy_mix, fertility, histogram_sort, hnsw, language_id, license_scan, packing,
                      rank_queue_bpe, simhash, toxicity)
from souk.llm.common import in_held_out_fold, read_corpus
from souk.llm.token_store import TokenStore

SHARDS = 16
NEAREST = 5
QUALITY_VOCABULARY = "piece_bpe_32k.model"
STORE_VOCABULARY = "byte_bpe_50k.json"
RANK_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def license_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in each document, and the first one's licence."""
    docs = read_corpus(spark, tables_dir, "documents")
    notices = license_scan.license_notices(F.col("text"))
    return (docs.select("doc_id", notices.alias("notices"))
            .select("doc_id", F.get("notices", F.lit(0))["license"].alias("license"), "notices"))


def balanced_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents in 16 shards of near equal bytes, in order of id."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    placed = histogram_sort.shard_by_size(docs, key=F.col("doc_id"), size=size, shards=SHARDS)
    return placed.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document gives to a mix with target weights per source."""
    docs = read_corpus(spark, tables_dir, "documents")
    mixed = entropy_mix.mix_sources(docs, keep=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, tables_dir, "documents")
    held_out = in_held_out_fold(F.col("doc_id"))
    found = language_id.identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))


def document_quality_job(spark: SparkSession, tables_dir: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Which documents pass the quality rules, with the figures behind it."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    judged = fertility.judge_documents(docs, vocabulary(QUALITY_VOCABULARY, tokenizer_dir),
                                       keep_text=False)
    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    more = ("chars_per_token", "byte_share", "token_entropy")
    return judged.select("doc_id", *[F.col("fertility")[f].alias(f) for f in figures],
                         "base_failed", "kept", *[F.col("fertility")[f].alias(f) for f in more])


def token_store_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids written to binary shards, then looked up by key and read back."""
    docs = read_corpus(spark, tables_dir, "documents")
    store = TokenStore.write(docs, vocabulary(STORE_VOCABULARY, tokenizer_dir))
    return store.read(docs.select("doc_id")).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near copies."""
    groups = simhash.near_duplicate_groups(read_corpus(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def _toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity_model(docs, labels.where(~in_held_out_fold(F.col("doc_id"))))


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, learned from three quarters of the labels."""
    docs = read_corpus(spark, tables_dir, "documents")
    model = _toxicity_model(docs, read_corpus(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity_column(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def token_ids_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    docs = read_corpus(spark, tables_dir, "documents")
    ranks = vocabulary(RANK_VOCABULARY, tokenizer_dir)
    coded = docs.select("doc_id", rank_queue_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    vectors = read_corpus(spark, tables_dir, "embeddings")
    return hnsw.nearest(hnsw.build_index(vectors), vectors.where("vec_id % 50 = 0"), NEAREST)


def packed_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 ids."""
    docs = read_corpus(spark, tables_dir, "documents")
    pieces = packing.pack_documents(docs, vocabulary(STORE_VOCABULARY, tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


# ---------------------------------------------------------------- pipeline stages
#
# Each takes (spark, docs, tables_dir) and returns documents with their own columns.

def _beside_own_columns(docs: DataFrame, needed: tuple[str, ...],
                        stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``stage`` makes of ``docs``, whose other columns can't clash with those it adds."""
    names = [c if c in needed else f"own_{i}" for i, c in enumerate(docs.columns)]
    return stage(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null, empty and short texts don't."""
    model_file = vocabulary(QUALITY_VOCABULARY)
    return _beside_own_columns(docs, ("text", "lang"),
                               lambda d: fertility.judge_documents(d, model_file).where("kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below the threshold; labels are those of the folder.

    A null text is scored as an empty one.
    """
    model = _toxicity_model(docs, read_corpus(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_column(spark, model, F.col("text")) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id.

    Distinct texts stay even if they share an id or have none.  All null and
    empty texts are one group.
    """
    return simhash.one_of_each_group(docs)


def repeat_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the source mix takes it; null and empty texts once."""
    def repeated(d: DataFrame) -> DataFrame:
        return entropy_mix.mix_sources(d).withColumn(
            "copies", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))

    return _beside_own_columns(docs, ("doc_id", "text", "source"), repeated)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, as little-endian 32-bit numbers.

    ``decoded_sha256`` is the digest of the bytes that the ids decode to.  A null
    or empty text has no id.
    """
    coded = rank_queue_bpe.round_trip(F.col("text"), vocabulary(RANK_VOCABULARY))
    return (docs.select("doc_id", "lang", "source", coded.alias("coded"))
            .select("doc_id", "lang", "source", F.col("coded.ids").alias("ids"),
                    (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("coded.decoded", 256).alias("decoded_sha256")))
