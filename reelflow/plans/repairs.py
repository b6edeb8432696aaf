"""Jobs that put landed tables right: copies of events, users to forget, and gaps in the metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeexpr import utc_day
from ..operators import report
from ..operators.daily import with_day
from ..schemas import EVENT_COLUMNS
from ..session import enable_checkpoints, new_run_dir
from ..sources.event_table import EventTable
from ..sources.metrics_store import KEY, MetricsTable
from ..sources.states import StateStore
from ..sources.tables import read_source
from ..streaming.refresh import affected_days
from .rollups import BACKFILL_BATCH_ID
from .tables import event_days, refresh, seeded_metrics_table, WRITE_EVENT_TABLE_SQL


def remove_copies(events: DataFrame, table: EventTable, store: StateStore, conflicts_path: str) -> None:
    """Write ``events`` to ``table`` with one row of each group equal in all columns.

    Different rows that share an event id all stay and are also written to
    ``conflicts_path``.  ``store`` gets the states of the days that had copies.
    """
    enable_checkpoints(events.sparkSession)
    found = with_day(events).groupBy(*EVENT_COLUMNS, "date").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    kept = found.drop("n")
    table.write(kept)
    shared = kept.groupBy("event_id").count().where("count > 1")
    kept.join(shared, "event_id", "left_semi").write.parquet(conflicts_path)
    days = found.where("n > 1").select("date").distinct()
    store.write_events_batch(kept.join(days, "date", "left_semi"), BACKFILL_BATCH_ID)


def remove_redelivered_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event table after copies from repeated deliveries are removed."""
    root = new_run_dir(spark, "redelivered")
    table = EventTable(f"{root}/events")
    remove_copies(read_source(spark, source_dir, "view_events"), table, StateStore(f"{root}/states"), f"{root}/conflicts")
    return table.events(spark)


REMOVE_REDELIVERED_EVENTS_SQL = WRITE_EVENT_TABLE_SQL.replace("SELECT *", "SELECT DISTINCT *")


def most_active_user(events: DataFrame) -> DataFrame:
    """The user with the most events, the first in byte order of several."""
    return events.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(1).select("user_id")


def erase(spark: SparkSession, events: DataFrame, users: DataFrame, table: EventTable, store: StateStore,
          metrics: MetricsTable) -> None:
    """Write ``events`` without those of ``users`` (column user_id) and bring states and metrics in line.

    States are rebuilt for the days that lost events; metrics also for the days
    1 and 7 before, whose retention looks at them.
    """
    events, users = with_day(events), users.select("user_id").distinct()
    lost = event_days(events.join(users, "user_id", "left_semi"))
    table.write(events.join(users, "user_id", "left_anti"))
    left = table.events(spark)
    if lost:
        store.write_events_batch(left.where(F.col("date").isin(lost)), BACKFILL_BATCH_ID)
        refresh(spark, left, metrics, affected_days(lost))


def erase_users(spark: SparkSession, source_dir: str, users: DataFrame | None = None) -> DataFrame:
    """Daily metrics after the history of ``users`` (default: the most active one) is deleted."""
    root = new_run_dir(spark, "erased")
    metrics = seeded_metrics_table(spark, source_dir)
    events = read_source(spark, source_dir, "view_events")
    erase(spark, events, most_active_user(events) if users is None else users,
          EventTable(f"{root}/events"), StateStore(f"{root}/states"), metrics)
    return report.metrics_wide(metrics.read(spark)).drop("last_computed_at")


def complete_metrics(events: DataFrame, metrics: MetricsTable) -> DataFrame:
    """Upsert the metrics that are due and return them as (metric_date, metric_name, reason).

    On days with events, a metric is due when it is ``missing``, and retention when
    it is ``unsettled``: stored before the seventh day after was over.
    """
    spark = events.sparkSession
    enable_checkpoints(spark)
    stored = metrics.read(spark).select(*KEY, utc_day(F.col("computed_at")).alias("computed_on"), F.lit(True).alias("stored"))
    early = (F.col("metric_name") == "retention") & (F.col("computed_on") < F.date_add("metric_date", 8))
    due = (report.metric_rows(report.daily_report(events)).join(stored, KEY, "left")
           .withColumn("reason", F.when(F.col("stored").isNull(), "missing").when(early, "unsettled"))
           .where("reason IS NOT NULL").select(*KEY, "value", "reason").checkpoint(eager=True))
    metrics.upsert(due.drop("reason"))
    return due.drop("value")


def complete_daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily metrics after gaps are filled and early retention figures are settled."""
    metrics = seeded_metrics_table(spark, source_dir)
    complete_metrics(read_source(spark, source_dir, "view_events"), metrics)
    return report.metrics_wide(metrics.read(spark)).drop("last_computed_at")
