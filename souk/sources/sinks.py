"""Purchase-event sinks: the ``purchases`` topic, or a folder offline.

A message is keyless; its value is the UTF-8 JSON of the event.  The
request id travels beside the value (a Kafka header, or a column in the
folder sink) so that a consumer can trace a message to its request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.schemas import PURCHASE_EVENTS, PURCHASE_MESSAGES

PURCHASES_TOPIC = "purchases"

# An event without the request id, which travels beside the message.
EVENT_VALUE_SCHEMA = StructType(PURCHASE_EVENTS.fields[1:])


def publish_to_folder(messages: DataFrame, folder: str) -> str:
    """Write ``request_id, value`` messages to the new folder ``folder``."""
    messages.select("request_id", "value").write.parquet(folder)
    return folder


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of a folder sink: ``request_id`` and ``value``."""
    return spark.read.schema(PURCHASE_MESSAGES).parquet(folder)


def kafka_records(messages: DataFrame) -> DataFrame:
    """Messages shaped for the Kafka sink: no key, the request id as a header."""
    header = F.struct(F.lit("request_id").alias("key"),
                      F.col("request_id").cast("string").cast("binary").alias("value"))
    return messages.select(F.col("value"), F.array(header).alias("headers"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str,
                     topic: str = PURCHASES_TOPIC, options: dict[str, str] | None = None) -> None:
    """Publish messages to Kafka (needs the Spark Kafka connector on the class path)."""
    writer = (kafka_records(messages).write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic).option("includeHeaders", "true"))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse message values back into event columns."""
    parsed = F.from_json(F.col("value").cast("string"), EVENT_VALUE_SCHEMA)
    return messages.select("request_id", parsed.alias("_e")).select("request_id", "_e.*")
