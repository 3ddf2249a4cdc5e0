"""Tables that streaming queries append to, one folder per micro-batch."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from souk.sources.fs import matching_paths

BATCH_FOLDER = "batch"
_MARKER = "_SUCCESS"
# Upper bound on the files one micro-batch takes, so a stream started on a
# large backlog works through it in batches of bounded size.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000


class BatchTable:
    """Rows written by micro-batches, each attempt in a folder of its own.

    An attempt counts once its completion marker is there, which Spark writes
    after all files are in place.  A batch that was cut off midway is written
    again in full when it is replayed, and readers never see the unmarked
    attempt.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _complete(self, batch_id: int | None = None) -> dict[int, str]:
        """The folder of the complete attempt of each batch, or of one batch."""
        batch = "*" if batch_id is None else batch_id
        marks = matching_paths(self.spark, f"{self.path}/{BATCH_FOLDER}-{batch}/*/{_MARKER}")
        folders = [m.rsplit("/", 1)[0] for m in reversed(marks)]
        return {int(f.rsplit("/", 2)[1].rsplit("-", 1)[1]): f for f in folders}

    def write(self, rows: DataFrame, batch_id: int) -> bool:
        """Write the rows of micro-batch ``batch_id`` unless that was completed before.

        A complete earlier write of the same batch (a replay after a failure)
        is kept as it is: nothing is written twice and nothing is deleted.
        Returns whether it wrote.
        """
        if self._complete(batch_id):
            return False
        (rows.select(*self.schema.names).write
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
         .parquet(f"{self.path}/{BATCH_FOLDER}-{batch_id}/{uuid.uuid4().hex}"))
        return True

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or those of batches before ``before``."""
        return self._read([folder for batch, folder in sorted(self._complete().items())
                           if before is None or batch < before])

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows written by micro-batch ``batch_id`` (none if it wrote none)."""
        return self._read(list(self._complete(batch_id).values()))


def request_stream(spark: SparkSession, folder: str, table: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The files ``<folder>/<table>*.parquet`` as a stream, repeats dropped.

    New files that appear in ``folder`` are picked up in later micro-batches;
    each micro-batch takes at most ``max_files_per_trigger`` files.
    """
    limit = max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER
    reader = (spark.readStream.schema(schema)
              .option("pathGlobFilter", f"{table}*.parquet")
              .option("maxFilesPerTrigger", str(limit)))
    return reader.parquet(folder).dropDuplicates(["request_id"])


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``handler`` per micro-batch and a checkpoint.

    With ``available_now`` the query processes what is there and stops;
    otherwise it runs until stopped.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
