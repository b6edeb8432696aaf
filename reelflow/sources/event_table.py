"""The event table: stored events partitioned by UTC day.

Rows are written clustered: range-partitioned on (date, user_id, timestamp)
and sorted the same way inside each file, so one user's events sit together
in time order (what the user-journey and retention reads want) while a very
active user is still split over several tasks by time.  Writes use dynamic
partition overwrite: rewriting a day replaces that day only.

Tables fed by streams or batch loads add a ``batch_id`` partition level under
the day, so each micro-batch or load owns its partitions; replaying it
replaces exactly its own rows and never touches rows of other batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..operators.daily import with_day
from .tables import read_table, write_partitioned

CLUSTER_COLUMNS = ["date", "user_id", "timestamp"]


@dataclass(frozen=True)
class EventTable:
    path: str
    by_batch: bool = False

    @property
    def partition_columns(self) -> list[str]:
        return ["date", "batch_id"] if self.by_batch else ["date"]

    @property
    def schema(self) -> T.StructType:
        if self.by_batch:
            return T.StructType(S.EVENT_TABLE.fields + [T.StructField("batch_id", T.LongType())])
        return S.EVENT_TABLE

    def write(self, events: DataFrame, batch_id: int | None = None, cluster: bool = True,
              extra_columns: list[str] | None = None) -> None:
        """Write events (stored columns; ``date`` is added when missing).

        ``cluster`` range-partitions by (date, user_id, timestamp) before the
        sorted write, so files are balanced and each holds a contiguous run
        of users; without it, rows are only sorted inside their current tasks
        (one file per task and day).  Streams cluster their persisted
        micro-batches too: the range bounds are sampled from the cached batch.
        """
        rows = with_day(events)
        cols = S.EVENT_COLUMNS + (extra_columns or []) + ["date"]
        if self.by_batch:
            if batch_id is None:
                raise ValueError("a batch-partitioned event table needs a batch_id")
            rows = rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            cols = cols + ["batch_id"]
        rows = rows.select(*cols)
        if cluster:
            # The row id breaks ties, so even many identical copies of one event spread over tasks.
            rows = (rows.withColumn("_tie", F.monotonically_increasing_id())
                    .repartitionByRange(*CLUSTER_COLUMNS, "_tie").drop("_tie"))
        rows = rows.sortWithinPartitions(*CLUSTER_COLUMNS)
        write_partitioned(rows, self.path, self.partition_columns, bloom_filter="event_id")

    def read(self, spark: SparkSession, extra: T.StructType | None = None) -> DataFrame:
        schema = self.schema if extra is None else T.StructType(
            S.STORED_EVENT.fields + list(extra.fields) + [f for f in self.schema.fields
                                                         if f.name in ("date", "batch_id")])
        return read_table(spark, self.path, schema)

    def events(self, spark: SparkSession) -> DataFrame:
        """The stored rows with the eight event columns and ``date``."""
        return self.read(spark).select(*S.EVENT_COLUMNS, "date")


def compact_days(spark: SparkSession, source: EventTable, target: EventTable, days=None) -> None:
    """Fold a batch-partitioned event table into a day-partitioned, clustered table at a new location.

    Streamed ingest leaves one partition per (day, micro-batch); reading a day
    then opens many small files.  This rewrites the given days (default: all)
    as one clustered partition each.  The source is only read, and rewriting
    the same days again replaces them with the same rows.
    """
    if target.by_batch or not source.by_batch:
        raise ValueError("compaction reads a batch-partitioned table into a day-partitioned one")
    rows = source.read(spark)
    if days is not None:
        rows = rows.where(F.col("date").isin(*sorted(set(days))))
    target.write(rows.select(*S.EVENT_COLUMNS, "date"))
