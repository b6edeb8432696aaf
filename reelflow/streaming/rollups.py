"""Streams over the event table: rollup states, exact daily active users and
late-event daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.values import ratio
from ..operators import rollups
from ..operators.daily import finish_progress, is_finish, is_start, with_day
from ..sources.states import StateStore
from ..sources.tables import read_table, write_partitioned

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DAY_TOTALS = T.StructType([T.StructField(name, T.LongType()) for name in (
    "processed", "starts", "finishes", "progress_sum", "progress_count")] + [T.StructField("date", T.DateType())])


def _run(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "60 seconds")
    return writer.start()


def rollup_batch(events: DataFrame, batch_id: int, store: StateStore) -> None:
    events = with_day(events).persist()
    try:
        store.write_events_batch(events, batch_id)
    finally:
        events.unpersist()


def start_rollups(events: DataFrame, store: StateStore, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Write the rollup states (and the exact user and starter sets) of every micro-batch under its id."""
    writer = events.writeStream.foreachBatch(lambda df, bid: rollup_batch(df, bid, store))
    return _run(writer, checkpoint, available_now, processing_time)


def merged_movie_views(spark: SparkSession, store: StateStore) -> DataFrame:
    """The movie-view state merged over micro-batches: (date, movie_id, views_count)."""
    return (rollups.merge_movie_views(store.read(spark, "movie_view_states"))
            .withColumnRenamed("views", "views_count"))


def start_user_sets(events: DataFrame, store: StateStore, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Write only the distinct users of every micro-batch, all that exact daily active users need."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch({"user_set_states": rollups.user_set_state(batch)}, batch_id)

    return _run(events.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


def exact_dau(spark: SparkSession, store: StateStore) -> DataFrame:
    """Exact daily active users from per-batch user sets: a user seen in several batches counts once."""
    sets = store.read(spark, "user_set_states")
    return sets.groupBy("date").agg(F.count_distinct("user_id").cast("double").alias("dau"))


def start_daily_counts(events: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Keep (date, events) counts of a stream of stored events.

    A streaming aggregation by event day with no watermark: its state holds
    one row per calendar day (bounded by the calendar, not the data), and a
    late event adds to its own day whenever it arrives.  Each trigger writes
    the complete, small result table.
    """
    counts = with_day(events).groupBy("date").agg(F.count(F.lit(1)).alias("events"))

    def write(df: DataFrame, _bid: int) -> None:
        df.write.mode("overwrite").parquet(table_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return _run(writer, checkpoint, available_now, processing_time)


def start_day_totals(events: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Keep the additive figures of every day in a table partitioned by ``date``.

    Running totals live in a RocksDB state store, on disk rather than on the
    heap, and only days with new events leave the stream.  Each such day
    replaces its own partition, so a repeated trigger changes nothing and a
    trigger's cost follows its events, not the length of the history.  A late
    event adds to its day whenever it arrives.  Rows without a day are left out.
    """
    totals = with_day(events).where("date IS NOT NULL").groupBy("date").agg(
        F.count(F.lit(1)).alias("processed"), F.count_if(is_start()).alias("starts"), F.count_if(is_finish()).alias("finishes"),
        F.coalesce(F.sum(finish_progress().cast("long")), F.lit(0)).alias("progress_sum"),
        F.count(finish_progress()).alias("progress_count"))

    def write(changed: DataFrame, _batch_id: int) -> None:
        write_partitioned(changed.repartition("date"), table_path, ["date"])

    conf = events.sparkSession.conf
    before = conf.get(STATE_STORE_KEY)
    conf.set(STATE_STORE_KEY, ROCKSDB)  # a query keeps the store it was started with
    try:
        return _run(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now, processing_time)
    finally:
        conf.set(STATE_STORE_KEY, before)


def day_figures(spark: SparkSession, table_path: str) -> DataFrame:
    """(date, processed, avg_watch_time_seconds, view_conversion) from the table of day totals."""
    totals = read_table(spark, table_path, DAY_TOTALS)
    return totals.select("date", "processed", ratio(F.col("progress_sum"), F.col("progress_count")).alias("avg_watch_time_seconds"),
                         ratio(F.col("finishes"), F.col("starts")).alias("view_conversion"))
