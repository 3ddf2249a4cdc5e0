"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from souk.session import new_work_dir


def write_once(df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work root and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
