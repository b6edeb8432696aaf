"""Jobs that write and maintain tables: the event table, table set-up, the
metrics upsert and the metric refresh runs."""

from __future__ import annotations

import datetime as dt
import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions.timeexpr import utc_day
from ..operators import report
from ..operators.daily import with_day
from ..session import enable_checkpoints, new_run_dir, shared_dir
from ..sources import messages as M
from ..sources.event_table import EventTable
from ..sources.metrics_store import MetricsTable
from ..sources.states import STATE_SCHEMAS, StateStore
from ..sources.tables import path_exists, read_source, source_path, write_partitioned


def write_event_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land view_events in a day-partitioned, user-clustered event table and read it back."""
    table = EventTable(new_run_dir(spark, "event-table"))
    table.write(read_source(spark, source_dir, "view_events"))
    return table.events(spark)


WRITE_EVENT_TABLE_SQL = """
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM view_events
"""

# ---- set-up -------------------------------------------------------------------------------------

TABLE_NAMES = ["view_events", "movie_view_states", "type_count_states", "watch_time_states",
               "user_sketch_states", "daily_metrics"]


def table_schemas() -> dict:
    return {"view_events": S.EVENT_TABLE, **STATE_SCHEMAS, "daily_metrics": S.METRICS}


def table_partitions(name: str) -> list[str]:
    if name == "daily_metrics":
        return ["metric_date"]
    if name == "view_events":
        return ["date"]
    return ["batch_id"]


def write_empty(spark: SparkSession, path: str, schema: T.StructType, partitions: list[str]) -> None:
    """An empty partitioned table that plain Parquet readers can open: one file without rows holds its columns."""
    stored = T.StructType([f for f in schema.fields if f.name not in partitions])
    inside = "/".join(f"{p}=__HIVE_DEFAULT_PARTITION__" for p in partitions)
    spark.createDataFrame([], stored).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/{inside}")


def init_tables(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """Create each table that is absent as an empty, typed, partitioned table.

    Existing tables are left as they are.  Returns (table_name, created):
    a second run reports false everywhere and changes nothing.
    """
    results = []
    schemas = table_schemas()
    for name in TABLE_NAMES:
        path = locations[name]
        created = False
        if not path_exists(spark, path):
            write_empty(spark, path, schemas[name], table_partitions(name))
            created = True
        results.append((name, created))
    return spark.createDataFrame(results, "table_name string, created boolean")


def init_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set up tables where the landed tables already exist: the event table, three
    state tables and the metrics table are found; the user-sketch state table
    is created under the shared work folder, where a later run finds it."""
    locations = {name: source_path(source_dir, name) for name in TABLE_NAMES if name != "user_sketch_states"}
    locations["user_sketch_states"] = (
        f"{shared_dir(spark)}/tables-{hashlib.md5(source_dir.encode()).hexdigest()[:12]}/user_sketch_states")
    return init_tables(spark, locations)


# ---- metrics ------------------------------------------------------------------------------------

def seeded_metrics_table(spark: SparkSession, source_dir: str) -> MetricsTable:
    """A metrics table in a fresh folder holding the landed daily_metrics rows."""
    table = MetricsTable(f"{new_run_dir(spark, 'metrics')}/daily_metrics")
    table.seed(spark, read_source(spark, source_dir, "daily_metrics"))
    return table


def event_days(events: DataFrame) -> list[dt.date]:
    """Distinct UTC days of the events (one row per calendar day, so bounded)."""
    return [r[0] for r in with_day(events).select("date").distinct().collect()]


def refresh(spark: SparkSession, events: DataFrame | None, table: MetricsTable, days=None,
            computed_at: dt.datetime | None = None, states: StateStore | None = None) -> DataFrame:
    """Recompute the five metrics of ``days`` and upsert them.

    Without ``days``, every day with events is refreshed.
    By default the figures come from the events (only the days, and the days
    1 and 7 later, are read).  With ``states`` they come from the merged
    rollup states and exact user sets instead, which give the same values
    while reading a few rows per user and day.  Returns the run summary
    (date, processed); the report (one row per day) is checkpointed so the
    upsert and the summary read the same figures.
    """
    days = None if days is None else sorted(set(days))
    enable_checkpoints(spark)
    if states is not None:
        rep = states.report(spark, days).checkpoint(eager=True)
    elif days is None:
        rep = report.daily_report(events).checkpoint(eager=True)
    else:
        scoped = report.events_for_report(events, days)
        rep = report.daily_report(scoped, report.days_frame(spark, days)).checkpoint(eager=True)
    table.upsert(report.metric_rows(rep), computed_at)
    return rep.select("date", "processed")


def upsert_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the metric rows of every day with events into a copy of daily_metrics."""
    table = seeded_metrics_table(spark, source_dir)
    events = read_source(spark, source_dir, "view_events")
    table.upsert(report.metric_rows(report.daily_report(events)))
    return table.read(spark)


def refresh_daily_metrics(spark: SparkSession, source_dir: str, days=None) -> DataFrame:
    """Refresh the requested days (default: every day with events) and return the metrics table."""
    table = seeded_metrics_table(spark, source_dir)
    events = read_source(spark, source_dir, "view_events")
    refresh(spark, events, table, days).collect()
    return table.read(spark)


def refresh_yesterday(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                      table: MetricsTable | None = None) -> DataFrame:
    """The scheduled run: refresh the day before ``as_of`` and return (date, processed, elapsed_seconds).

    ``as_of`` defaults to today in UTC.  ``table`` is the lasting metrics table to
    update; without it a copy of the landed one is used.
    """
    started = time.monotonic()
    table = table or seeded_metrics_table(spark, source_dir)
    events = read_source(spark, source_dir, "view_events")
    target = (as_of or dt.datetime.now(dt.timezone.utc).date()) - dt.timedelta(days=1)
    summary = refresh(spark, events, table, [target]).collect()
    processed = summary[0]["processed"] if summary else 0
    elapsed = time.monotonic() - started
    return spark.createDataFrame([(target, int(processed), float(elapsed))],
                                 "date date, processed bigint, elapsed_seconds double")


def replay_schedule(messages: DataFrame, table: MetricsTable) -> None:
    """Leave in ``table`` what daily runs over an Avro topic would have stored.

    One run belongs to each UTC day on which messages arrived.  It knows the
    events that arrived by then and stores the metrics of the day before, which
    later runs never touch; so all runs are computed together and upserted once.
    """
    spark = messages.sparkSession
    path = new_run_dir(spark, "scheduled-events")
    decoded = M.normalize_wire_time(M.classify_avro_messages(messages))
    M.good(decoded).select(*S.EVENT_COLUMNS, "date", utc_day(F.col("arrived_at")).alias("known_on")).write.parquet(path)
    days = messages.select(F.date_sub(utc_day(F.col("arrived_at")), 1).alias("date")).distinct()
    table.upsert(report.metric_rows(report.next_day_report(spark.read.parquet(path), days)))


def scheduled_metrics_runs(spark: SparkSession, source_dir: str, table: MetricsTable | None = None) -> DataFrame:
    """Daily metrics as the scheduled runs leave them, one row per day.

    ``table`` is the lasting metrics table; without it a copy of the landed one is used.
    """
    table = table or seeded_metrics_table(spark, source_dir)
    replay_schedule(read_source(spark, source_dir, "topic_messages"), table)
    return report.metrics_wide(table.read(spark)).drop("last_computed_at")


def metrics_table_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.metrics_wide(read_source(spark, source_dir, "daily_metrics"))


METRICS_TABLE_REPORT_SQL = """
SELECT metric_date,
  max(CASE WHEN metric_name = 'dau' THEN CAST(value AS DOUBLE) END) AS dau,
  max(CASE WHEN metric_name = 'avg_watch_time_seconds' THEN CAST(value AS DOUBLE) END) AS avg_watch_time_seconds,
  max(CASE WHEN metric_name = 'view_conversion' THEN CAST(value AS DOUBLE) END) AS view_conversion,
  max(CASE WHEN metric_name = 'retention' THEN CAST(json_extract(value, '$.d1') AS DOUBLE) END) AS retention_d1,
  max(CASE WHEN metric_name = 'retention' THEN CAST(json_extract(value, '$.d7') AS DOUBLE) END) AS retention_d7,
  max(CASE WHEN metric_name = 'top_movies' THEN array_to_string(list_transform(
        from_json(value, '[{"movie_id": "VARCHAR", "views": "BIGINT"}]'),
        lambda x: x.movie_id || ':' || CAST(x.views AS VARCHAR)), ',') END) AS top_movies,
  max(computed_at) AS last_computed_at
FROM daily_metrics GROUP BY metric_date
"""


def register_catalog_tables(spark: SparkSession, locations: dict[str, str], prefix: str = "") -> list[str]:
    """Register existing table folders in the session catalog so SQL can name them.

    Each is an external Parquet table (``CREATE TABLE IF NOT EXISTS ... USING
    parquet PARTITIONED BY ... LOCATION``) named ``prefix`` + table name; its
    partitions are then recovered from the folder layout.  Already registered
    names are left as they are.  A temporary view of the same name would
    shadow the table, hence the optional prefix.
    """
    schemas = table_schemas()
    done = []
    for name, path in locations.items():
        parts = table_partitions(name)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas[name].fields)
        table = f"{prefix}{name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{table}` ({cols}) USING parquet "
                  f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{path}'")
        spark.sql(f"ALTER TABLE `{table}` RECOVER PARTITIONS")
        done.append(table)
    return done
