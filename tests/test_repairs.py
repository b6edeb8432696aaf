"""Repairs of landed tables: copies, erased users and incomplete metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelflow.operators import report, rollups
from reelflow.operators.daily import with_day
from reelflow.plans import repairs, tables
from reelflow.session import new_run_dir
from reelflow.sources.event_table import EventTable
from reelflow.sources.states import StateStore
from reelflow.sources.tables import read_source
from reelflow.streaming.refresh import affected_days

from .helpers import duck, rows_of


def wide(rows) -> dict:
    return {r["metric_date"]: tuple(r)[1:7] for r in rows.collect()}


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_copies_are_removed(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert rows_of(repairs.remove_redelivered_events(spark, path)) == duck(path, repairs.REMOVE_REDELIVERED_EVENTS_SQL)


def test_conflicts_stay_and_states_of_repaired_days_are_rebuilt(spark, sf_small):
    events = read_source(spark, sf_small, "view_events").distinct()
    first = events.orderBy("timestamp", "event_id").limit(1).cache()
    changed = first.withColumn("movie_id", F.lit("another"))
    root = new_run_dir(spark, "t-copies")
    table, store = EventTable(f"{root}/events"), StateStore(f"{root}/states")
    repairs.remove_copies(events.unionByName(first).unionByName(changed), table, store, f"{root}/conflicts")
    expected = with_day(events.unionByName(changed))
    assert rows_of(table.events(spark)) == rows_of(expected)
    conflicts = {r["movie_id"] for r in spark.read.parquet(f"{root}/conflicts").where(
        F.col("event_id") == first.first()["event_id"]).collect()}
    assert conflicts == {"another", first.first()["movie_id"]}
    day = with_day(first).first()["date"]
    kept = rollups.type_count_state(expected.where(F.col("date") == F.lit(day)))
    assert rows_of(store.read(spark, "type_count_states").select(kept.columns)) == rows_of(kept)


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_erased_users_leave_the_metrics(spark, request, folder):
    path = request.getfixturevalue(folder)
    events = with_day(read_source(spark, path, "view_events"))
    user = repairs.most_active_user(events).first()["user_id"]
    lost = tables.event_days(events.where(F.col("user_id") == user))
    left = events.where(F.col("user_id") != user)
    fresh = report.daily_report(left, report.days_frame(spark, affected_days(lost)))
    stamped = report.metric_rows(fresh).withColumn("computed_at", F.current_timestamp())
    expected = wide(tables.metrics_table_report(spark, path)) | wide(report.metrics_wide(stamped))
    assert wide(repairs.erase_users(spark, path)) == expected


def test_erasing_an_unknown_user_changes_nothing(spark, sf_small):
    users = spark.createDataFrame([("nobody has this id",)], "user_id string")
    assert wide(repairs.erase_users(spark, sf_small, users)) == wide(tables.metrics_table_report(spark, sf_small))


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_only_due_metrics_are_completed(spark, request, folder):
    path = request.getfixturevalue(folder)
    events = read_source(spark, path, "view_events")
    metrics = tables.seeded_metrics_table(spark, path)
    before = {(r["metric_date"], r["metric_name"]): r for r in metrics.read(spark).collect()}
    fresh = {(r["metric_date"], r["metric_name"]): r["value"] for r in
             report.metric_rows(report.daily_report(events)).collect()}
    due = {(r["metric_date"], r["metric_name"]): r["reason"] for r in repairs.complete_metrics(events, metrics).collect()}
    after = {(r["metric_date"], r["metric_name"]): r["value"] for r in metrics.read(spark).collect()}
    expected = {}
    stored = {tuple(r)[:2]: r["at"] for r in read_source(spark, path, "daily_metrics").select(
        "metric_date", "metric_name", F.unix_seconds("computed_at").alias("at")).collect()}
    for key in fresh:
        settled = dt.datetime.combine(key[0] + dt.timedelta(days=8), dt.time(), dt.timezone.utc).timestamp()
        if key not in before:
            expected[key] = "missing"
        elif key[1] == "retention" and stored[key] < settled:
            expected[key] = "unsettled"
    assert due == expected
    assert after == {k: r["value"] for k, r in before.items()} | {k: fresh[k] for k in expected}
