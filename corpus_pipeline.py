"""From raw documents to token ids: filter, remove near copies, mix, encode.

Each stage takes ``(spark, docs, tables_dir)``, works on all that the stage
before it kept, and is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.jobs.common import write_once
from souk.llm import jobs
from souk.llm.common import read_corpus

STAGES = [
    ("quality rules", jobs.keep_good_quality),
    ("toxicity", jobs.drop_toxic),
    ("near duplicates", jobs.drop_near_duplicates),
    ("source mix", jobs.repeat_to_weights),
    ("token ids", jobs.encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of the documents that all stages keep."""
    docs = read_corpus(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = write_once(stage(spark, docs, tables_dir), "corpus-pipeline")
    return docs
