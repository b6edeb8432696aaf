"""Stream sources with the columns of a consumed topic.

On a cluster the topics are read with Spark's Kafka source; offline (and in
tests) a folder of Parquet files with the same columns stands in for the
topic, read as a file stream.  The file source records in its checkpoint
which files each micro-batch took, so a restart replays exactly the
unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       value_as_text: bool = False, options: dict | None = None) -> DataFrame:
    """A Kafka topic in the message layout (topic_partition, msg_offset, msg_key, msg_value, arrived_at).

    Needs the Kafka connector on the cluster's classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return messages_from_kafka(reader.load(), value_as_text)


def messages_from_kafka(raw: DataFrame, value_as_text: bool = False) -> DataFrame:
    """Kafka source rows (key, value, topic, partition, offset, timestamp, ...) in the message layout."""
    value = F.col("value").cast("string") if value_as_text else F.col("value")
    return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                      F.col("key").alias("msg_key"), value.alias("msg_value"),
                      F.col("timestamp").alias("arrived_at"))
