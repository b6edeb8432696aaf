"""Relay of an Avro topic to a JSON topic, for readers that take JSON only.

A relayed message keeps its key, partition and offset, so every user's events
stay in order and each can be traced to its source; offsets of messages that
could not be decoded are left out, as in a compacted topic.  Each micro-batch is
written under its own id, and a batch repeated after a stop replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas as S
from ..functions import avro
from ..sources import messages as M
from ..sources.tables import read_table, write_partitioned

BATCH = T.StructField("batch_id", T.LongType())


def as_json(messages: DataFrame, schema_id: int = S.WIRE_SCHEMA_ID) -> DataFrame:
    """Every Avro message with ``json``, its eight fields as one JSON object, and ``reason`` where it is bad.

    Texts are passed on as they are, the time included; a null position is written as null.
    """
    decoded = avro.decode_wire_event(
        messages.select("topic_partition", "msg_offset", "msg_key", "arrived_at", "msg_value"), "msg_value", schema_id)
    fields = F.to_json(F.struct(*S.EVENT_COLUMNS), {"ignoreNullFields": "false"})
    return decoded.select("topic_partition", "msg_offset", "msg_key", "arrived_at", "msg_value", "reason",
                          F.when(F.col("reason").isNull(), fields).alias("json"))


def relay_batch(messages: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch: good messages to ``root``/topic in offset order, bad ones to ``root``/rejected."""
    number = F.lit(int(batch_id)).cast("long").alias("batch_id")
    decoded = as_json(messages).persist()
    try:
        relayed = M.good(decoded).select("topic_partition", "msg_offset", "msg_key", F.col("json").alias("msg_value"),
                                         "arrived_at", number)
        ordered = relayed.repartitionByRange("topic_partition", "msg_offset").sortWithinPartitions(
            "topic_partition", "msg_offset")
        write_partitioned(ordered, f"{root}/topic", ["batch_id"])
        write_partitioned(M.quarantine_rows(decoded, "avro").select("*", number), f"{root}/rejected", ["batch_id"])
    finally:
        decoded.unpersist()


def start_relay(messages: DataFrame, root: str, processing_time: str | None = None) -> StreamingQuery:
    """Relay a stream of Avro messages to ``root``; started again there, it goes on where it stopped.

    Without ``processing_time`` it ends once all messages that are there have been relayed.
    """
    writer = messages.writeStream.foreachBatch(lambda df, n: relay_batch(df, n, root)).option(
        "checkpointLocation", f"{root}/checkpoint")
    return writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()


def relayed(spark: SparkSession, root: str) -> DataFrame:
    """The JSON topic that a relay wrote."""
    return read_table(spark, f"{root}/topic", T.StructType([*S.JSON_MESSAGE.fields, BATCH])).drop("batch_id")


def rejected(spark: SparkSession, root: str) -> DataFrame:
    """Messages that could not be relayed: partition, offset, reason and payload."""
    return read_table(spark, f"{root}/rejected", T.StructType([*S.REJECT.fields, BATCH])).drop("batch_id")
