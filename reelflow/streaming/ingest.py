"""Continuous ingest: topic -> decoded events -> event table, quarantine and rollup states.

Each micro-batch is decoded once (persisted for the batch), then written
under its batch id: good events to the event table, bad messages to the
quarantine with partition, offset and reason, and the rollup states (with
the exact per-day user and starter sets).  Every write is a dynamic overwrite of
(…, batch_id) partitions, so a batch that is replayed after a crash —
including one stopped between two of its writes — is rewritten in full and
leaves the tables as one uninterrupted run would.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources import messages as M
from ..sources.event_table import EventTable
from ..sources.states import StateStore
from ..sources.tables import read_table, write_partitioned
from .. import schemas as S

LINEAGE = ["topic_partition", "msg_offset"]


@dataclass(frozen=True)
class IngestTables:
    """Where one ingest pipeline keeps its outputs and its checkpoint."""

    root: str

    @property
    def events(self) -> EventTable:
        return EventTable(f"{self.root}/events", by_batch=True)

    @property
    def states(self) -> StateStore:
        return StateStore(f"{self.root}/states")

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def stored_events(self, spark: SparkSession) -> DataFrame:
        return self.events.events(spark)

    def landed_positions(self, spark: SparkSession) -> DataFrame:
        """(topic_partition, msg_offset, event_id) of every landed message."""
        extra = T.StructType([f for f in S.AVRO_MESSAGE.fields if f.name in LINEAGE])
        return self.events.read(spark, extra).select(*LINEAGE, "event_id")


def classify(messages: DataFrame, fmt: str) -> DataFrame:
    """Decode ``avro`` or ``json`` messages and normalize their times; every message keeps a row,
    with ``reason`` null when it can be stored."""
    if fmt == "avro":
        return M.normalize_wire_time(M.classify_avro_messages(messages))
    if fmt == "json":
        return M.normalize_wire_time(M.classify_json_messages(messages))
    raise ValueError(f"unknown message format {fmt!r}")


def ingest_batch(messages: DataFrame, batch_id: int, fmt: str, tables: IngestTables,
                 on_write: Callable[[str, int], None] | None = None) -> None:
    """Decode one micro-batch and write events, rejects and states under ``batch_id``."""
    classified = classify(messages, fmt).persist()
    try:
        good = M.good(classified).select(*S.EVENT_COLUMNS, *LINEAGE, "date")
        tables.events.write(good, batch_id, extra_columns=LINEAGE)
        if on_write:
            on_write("events", batch_id)
        rejects = (M.quarantine_rows(classified, fmt).drop("arrival_date")
                   .withColumn("batch_id", F.lit(int(batch_id)).cast("long")))
        write_partitioned(rejects, tables.quarantine, ["source", "batch_id"])
        if on_write:
            on_write("quarantine", batch_id)
        events = good.select(*S.EVENT_COLUMNS, "date")
        tables.states.write_events_batch(events, batch_id)
        if on_write:
            on_write("states", batch_id)
    finally:
        classified.unpersist()


def start_ingest(messages: DataFrame, fmt: str, tables: IngestTables, available_now: bool = True,
                 processing_time: str | None = None,
                 on_write: Callable[[str, int], None] | None = None) -> StreamingQuery:
    """Start the ingest stream with its checkpoint under ``tables.root``."""
    writer = (messages.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, fmt, tables, on_write))
              .option("checkpointLocation", tables.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "60 seconds")
    return writer.start()


def quarantine(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The rejected messages an ingest wrote, with partition, offset, reason, payload and batch id."""
    schema = T.StructType([f for f in S.REJECT.fields] + [T.StructField("arrived_at", T.TimestampType()),
                                                          T.StructField("batch_id", T.LongType())])
    return read_table(spark, tables.quarantine, schema)
