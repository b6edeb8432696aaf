"""A topic kept as a folder of Parquet files, the offline stand-in for a Kafka topic.

Messages are stored with the consumed-topic columns (topic_partition,
msg_offset, msg_key, msg_value, arrived_at), partitioned by topic_partition.
Publishing appends; offsets continue after the highest offset already in
each partition, and within a publish they follow the order given (each
user's events stay in order because a user always maps to one partition).
On a cluster with the Kafka connector, ``write_kafka`` sends the same
(key, value) rows with idempotence and acknowledgement from all replicas.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..operators.partitioning import sequence_within
from .tables import read_table, write_partitioned

DEFAULT_PARTITIONS = 3
PUBLISHED_MESSAGE = T.StructType(S.AVRO_MESSAGE.fields + [T.StructField("publish_no", T.LongType())])
PUBLISH_END = T.StructType([T.StructField("topic_partition", T.IntegerType()), T.StructField("next_offset", T.LongType()),
                            T.StructField("publish_no", T.LongType())])


def key_partition(key_text: str, partitions: int):
    """Topic partition of a text key: Spark's Murmur3 hash of the key modulo the partition count.

    This places the offline topic's rows; when writing to Kafka the producer
    assigns partitions itself from the key bytes, which keeps the same
    guarantee (one key, one partition) with a different mapping.
    """
    return F.pmod(F.hash(F.col(key_text)), F.lit(partitions)).cast("int")


@dataclass(frozen=True)
class TopicFolder:
    path: str
    partitions: int = DEFAULT_PARTITIONS

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, S.AVRO_MESSAGE)

    def publish(self, spark: SparkSession, rows: DataFrame, key_text: str, order_cols: list[str],
                arrived_at: dt.datetime | None = None) -> DataFrame:
        """Append (msg_key, msg_value) rows keyed by ``key_text``; returns the rows as written."""
        arrived_at = arrived_at or dt.datetime.now(dt.timezone.utc)
        keyed = rows.withColumn("topic_partition", key_partition(key_text, self.partitions))
        numbered = sequence_within(keyed, "topic_partition", order_cols, "_seq")
        start = (self.read(spark).groupBy("topic_partition")
                 .agg((F.max("msg_offset") + 1).alias("_start")))
        out = (numbered.join(F.broadcast(start), "topic_partition", "left")
               .select("topic_partition",
                       (F.coalesce("_start", F.lit(0)) + F.col("_seq")).cast("long").alias("msg_offset"),
                       "msg_key", "msg_value", F.lit(arrived_at).cast("timestamp").alias("arrived_at")))
        # Offsets depend on what the topic held before this write; pin them before appending.
        out = out.checkpoint(eager=True)
        out.write.mode("append").partitionBy("topic_partition").parquet(self.path)
        return out


@dataclass(frozen=True)
class RepeatableTopic:
    """A topic folder whose publishes are numbered, so that one that broke off can simply be called again.

    A publish writes its messages under its own number and then notes where its
    offsets end.  Until that note exists the publish is open: calling it again
    replaces what it wrote, and other publishes are refused, since their offsets
    would follow an unknown end.  Calling a noted publish again does nothing.
    Messages are written once besides the sorted copy that numbers them.
    """

    path: str
    partitions: int = DEFAULT_PARTITIONS

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, f"{self.path}/messages", PUBLISHED_MESSAGE)

    def ends(self, spark: SparkSession) -> DataFrame:
        """(publish_no, topic_partition, next_offset) of every finished publish."""
        return read_table(spark, f"{self.path}/ends", PUBLISH_END)

    def publish(self, spark: SparkSession, rows: DataFrame, key_text: str, order_cols: list[str], publish_no: int,
                arrived_at: dt.datetime | None = None) -> None:
        """Add (msg_key, msg_value) rows keyed by ``key_text``, in the order of ``order_cols`` within a key."""
        ends = self.ends(spark)
        if not ends.where(F.col("publish_no") == publish_no).isEmpty():
            return
        started = self.read(spark).select("publish_no").distinct()
        broken = started.where(F.col("publish_no") != publish_no).join(ends, "publish_no", "left_anti").first()
        if broken:
            raise RuntimeError(f"publish {broken[0]} broke off; call it again before publish {publish_no}")
        arrived_at = arrived_at or dt.datetime.now(dt.timezone.utc)
        numbered = sequence_within(rows.withColumn("topic_partition", key_partition(key_text, self.partitions)),
                                   "topic_partition", order_cols, "_seq")
        start = ends.groupBy("topic_partition").agg(F.max("next_offset").alias("_start"))  # a row per topic partition
        self._write(numbered.join(F.broadcast(start), "topic_partition", "left").select(
            "topic_partition", (F.coalesce("_start", F.lit(0)) + F.col("_seq")).cast("long").alias("msg_offset"),
            "msg_key", "msg_value", F.lit(arrived_at).cast("timestamp").alias("arrived_at"),
            F.lit(int(publish_no)).cast("long").alias("publish_no")))
        self._finish(spark, publish_no)

    def _write(self, messages: DataFrame) -> None:
        write_partitioned(messages, f"{self.path}/messages", ["publish_no"])

    def _finish(self, spark: SparkSession, publish_no: int) -> None:
        # Every partition gets a row, so a publish without messages is noted too.
        own = self.read(spark).where(F.col("publish_no") == publish_no).select("topic_partition", (F.col("msg_offset") + 1).alias("next_offset"))
        before = self.ends(spark).select("topic_partition", "next_offset")
        none = spark.range(self.partitions).select(F.col("id").cast("int").alias("topic_partition"), F.lit(0).cast("long").alias("next_offset"))
        ends = own.unionByName(before).unionByName(none).groupBy("topic_partition").agg(F.max("next_offset").alias("next_offset"))
        write_partitioned(ends.checkpoint().withColumn("publish_no", F.lit(int(publish_no)).cast("long")), f"{self.path}/ends", ["publish_no"])


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker, published to like a ``TopicFolder``."""

    bootstrap_servers: str
    name: str

    def ordered(self, rows: DataFrame, key_text: str, order_cols: list[str]) -> DataFrame:
        """Rows as they are sent: one task holds all rows of a key, in order."""
        return rows.repartition(key_text).sortWithinPartitions(key_text, *order_cols)

    def publish(self, spark: SparkSession, rows: DataFrame, key_text: str, order_cols: list[str]) -> None:
        write_kafka(self.ordered(rows, key_text, order_cols), self.bootstrap_servers, self.name)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish (msg_key, msg_value) rows to Kafka; needs the Kafka connector."""
    (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .option("kafka.acks", "all")
     .option("kafka.enable.idempotence", "true")
     .option("kafka.retries", "5")
     .save())
