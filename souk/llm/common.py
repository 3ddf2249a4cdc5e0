"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.sources.tables import table_path

# A word is a run of characters other than the six ASCII blanks.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_BLANKS = " \t\n\x0b\x0c\r"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one corpus table with the columns its files have."""
    return spark.read.parquet(table_path(folder, name))


def in_held_out_fold(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter no model learns from.

    A missing id counts as the empty text, so the answer is never null.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def uniform_hash(*cols: Column) -> Column:
    """A number in [0, 1) that depends on the values of ``cols`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
