"""An index of the event table by event id.

Event ids are random, so neither day folders nor minimum and maximum values
tell which part of the event table holds one.  The index has one row per id and
day; its files are sorted by id and carry Bloom filters, so a lookup opens the
few row groups that may hold the id, learns the days, and then reads only those
days' row groups of the event table whose own Bloom filters admit the id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..operators.daily import with_day
from .event_table import EventTable
from .tables import read_table, write_partitioned

ENTRY = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("date", T.DateType()),
                      T.StructField("copies", T.LongType()), T.StructField("batch_id", T.LongType())])


@dataclass(frozen=True)
class EventIdIndex:
    """Entries per batch of events at ``path``; a batch added again replaces its own entries."""

    path: str

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Index the events of one batch; earlier entries are not read."""
        entries = with_day(events).groupBy("event_id", "date").agg(F.count(F.lit(1)).alias("copies"))
        entries = entries.repartitionByRange("event_id", "date").sortWithinPartitions("event_id", "date")
        write_partitioned(entries.withColumn("batch_id", F.lit(int(batch_id)).cast("long")), self.path, ["batch_id"],
                          bloom_filter="event_id")

    def read(self, spark: SparkSession) -> DataFrame:
        """(event_id, date, copies) over all batches."""
        return (read_table(spark, self.path, ENTRY).groupBy("event_id", "date")
                .agg(F.sum("copies").cast("long").alias("copies")))

    def days_of(self, spark: SparkSession, event_id: str) -> list:
        """The days on which one event is stored (a few at most, so they may come to the driver)."""
        entries = read_table(spark, self.path, ENTRY).where(F.col("event_id") == F.lit(event_id))
        return sorted(r["date"] for r in entries.select("date").distinct().collect())

    def find(self, spark: SparkSession, table: EventTable, event_id: str) -> DataFrame:
        """Every stored row of one event, read from the parts of the table that may hold it."""
        events = table.read(spark).where(F.col("date").isin(self.days_of(spark, event_id)))
        return events.where(F.col("event_id") == F.lit(event_id)).select(*S.EVENT_COLUMNS)
