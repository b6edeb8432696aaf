"""Keep the metrics table current while events stream in.

Each micro-batch is landed in the event table and its states (rollups plus
the exact per-day user and starter sets) are written under its batch id.
Then every day it touches is recomputed, together with the day before (whose
day-1 retention it may change) and the day seven days before (day-7
retention), and upserted.

The recomputation reads only states of the days involved, never raw events:
the states give exactly the figures of the whole event table (sums, counts
and exact user sets merge across batches), at the size of a few rows per
user and day instead of every event.  Batch order and size do not change the
final values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.daily import with_day
from ..operators.report import metric_rows
from ..session import enable_checkpoints
from ..sources.event_table import EventTable
from ..sources.metrics_store import MetricsTable
from ..sources.states import StateStore


def affected_days(touched: list[dt.date]) -> list[dt.date]:
    return sorted({d - dt.timedelta(days=n) for d in touched for n in (0, 1, 7)})


def refresh_from_states(spark: SparkSession, store: StateStore, metrics: MetricsTable, days) -> DataFrame:
    """Recompute ``days`` from the merged states and upsert them; returns (date, processed)."""
    enable_checkpoints(spark)
    rep = store.report(spark, days).checkpoint(eager=True)
    metrics.upsert(metric_rows(rep))
    return rep.select("date", "processed")


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, events: EventTable, store: StateStore,
                  metrics: MetricsTable) -> None:
    batch = with_day(batch).persist()
    try:
        events.write(batch, batch_id)
        store.write_events_batch(batch, batch_id)
        # Distinct days of one micro-batch: at most one row per calendar day.
        touched = [r[0] for r in batch.select("date").distinct().collect()]
    finally:
        batch.unpersist()
    if touched:
        refresh_from_states(spark, store, metrics, affected_days(touched)).collect()


def start_refresh(spark: SparkSession, stream: DataFrame, events: EventTable, store: StateStore,
                  metrics: MetricsTable, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = "300 seconds") -> StreamingQuery:
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: refresh_batch(spark, df, bid, events, store, metrics))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
