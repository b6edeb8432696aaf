"""Streaming jobs run to completion over a table read as a stream.

Each job streams one Parquet table of the source folder (standing in for a
topic or for the event table's change feed) with an available-now trigger,
waits for the stream to drain, and returns the resulting table.  Outputs and
checkpoints go to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas as S
from ..sources import messages as M
from ..sources.event_table import EventTable
from ..sources.states import StateStore
from ..session import new_run_dir
from ..sources.tables import is_folder, source_path
from ..streaming import rollups as SR
from ..streaming.ingest import IngestTables, classify, start_ingest
from ..streaming.refresh import start_refresh
from ..streaming.relay import relayed, start_relay
from ..streaming.sources import table_stream
from .messages import JSON_STORED_EVENTS_SQL
from .tables import seeded_metrics_table


# Files that one micro-batch takes at most, unless the caller says otherwise.
FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, source_dir: str, name: str, schema, files_per_batch: int) -> DataFrame:
    """A table as a stream: its folder, or just its file where the table is a single one."""
    path = source_path(source_dir, name)
    if is_folder(spark, path):
        return table_stream(spark, path, schema, max_files_per_trigger=files_per_batch)
    return table_stream(spark, source_dir, schema, f"{name}.parquet", files_per_batch)


def stream_rollup_states(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    root = new_run_dir(spark, "stream-rollups")
    store = StateStore(f"{root}/states")
    events = _stream(spark, source_dir, "view_events", S.STORED_EVENT, files_per_batch)
    SR.start_rollups(events, store, f"{root}/checkpoint").awaitTermination()
    return SR.merged_movie_views(spark, store)


def stream_daily_active_users(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    root = new_run_dir(spark, "stream-dau")
    store = StateStore(f"{root}/states")
    events = _stream(spark, source_dir, "view_events", S.STORED_EVENT, files_per_batch)
    SR.start_user_sets(events, store, f"{root}/checkpoint").awaitTermination()
    return SR.exact_dau(spark, store)


def ingest_stream(spark: SparkSession, source_dir: str, fmt: str, root: str | None = None,
                  on_write=None, files_per_batch: int = FILES_PER_BATCH) -> IngestTables:
    """Run the ingest of one topic table to completion and return where it wrote.

    With the ``root`` of an earlier run it goes on from that run's checkpoint
    and lands only files that are new since.
    """
    tables = IngestTables(root or new_run_dir(spark, f"ingest-{fmt}"))
    name, schema = ("topic_messages", S.AVRO_MESSAGE) if fmt == "avro" else ("json_messages", S.JSON_MESSAGE)
    messages = _stream(spark, source_dir, name, schema, files_per_batch)
    start_ingest(messages, fmt, tables, on_write=on_write).awaitTermination()
    return tables


def ingest_avro_stream(spark: SparkSession, source_dir: str, root: str | None = None,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return ingest_stream(spark, source_dir, "avro", root, files_per_batch=files_per_batch).stored_events(spark)


INGEST_JSON_STREAM_SQL = JSON_STORED_EVENTS_SQL


def ingest_json_stream(spark: SparkSession, source_dir: str, root: str | None = None,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return ingest_stream(spark, source_dir, "json", root, files_per_batch=files_per_batch).stored_events(spark)


def late_event_daily_counts(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Good Avro messages per event day, kept by a streaming aggregation with no watermark."""
    root = new_run_dir(spark, "late-counts")
    messages = _stream(spark, source_dir, "topic_messages", S.AVRO_MESSAGE, files_per_batch)
    events = M.stored_events(classify(messages, "avro"))
    SR.start_daily_counts(events, f"{root}/counts", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema("date date, events bigint").parquet(f"{root}/counts")


def stream_refresh_metrics(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    root = new_run_dir(spark, "stream-refresh")
    metrics = seeded_metrics_table(spark, source_dir)
    events = EventTable(f"{root}/events", by_batch=True)
    store = StateStore(f"{root}/states")
    stream = _stream(spark, source_dir, "view_events", S.STORED_EVENT, files_per_batch)
    start_refresh(spark, stream, events, store, metrics, f"{root}/checkpoint").awaitTermination()
    return metrics.read(spark)


def relay_avro_as_json(spark: SparkSession, source_dir: str, root: str | None = None,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Pass the Avro topic on as JSON messages; with the ``root`` of an earlier run it goes on from there."""
    root = root or new_run_dir(spark, "json-relay")
    messages = _stream(spark, source_dir, "topic_messages", S.AVRO_MESSAGE, files_per_batch)
    start_relay(messages, root).awaitTermination()
    return relayed(spark, root).select("topic_partition", "msg_offset", "msg_key", "msg_value")


def stream_day_figures(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Processed events, average watch time and conversion of each day; the stream rewrites only days with new events."""
    root = new_run_dir(spark, "day-totals")
    events = _stream(spark, source_dir, "view_events", S.STORED_EVENT, files_per_batch)
    SR.start_day_totals(events, f"{root}/totals", f"{root}/checkpoint").awaitTermination()
    return SR.day_figures(spark, f"{root}/totals")


STREAM_DAY_FIGURES_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS processed,
  coalesce(avg(progress_seconds) FILTER (event_type = 'VIEW_FINISHED'), 0.0) AS avg_watch_time_seconds,
  coalesce(count(*) FILTER (event_type = 'VIEW_FINISHED') / nullif(count(*) FILTER (event_type = 'VIEW_STARTED'), 0), 0.0)
    AS view_conversion
FROM view_events GROUP BY 1
"""
