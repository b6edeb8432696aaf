"""Writes that must be safe to repeat: event table, set-up, upsert, compaction, backfill, history load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelflow import schemas as S
from reelflow.operators import report, rollups
from reelflow.plans import publishing, tables
from reelflow.plans.rollups import backfill_states
from reelflow.session import new_run_dir
from reelflow.sources.event_table import EventTable
from reelflow.sources.metrics_store import DuplicateKeyError, MetricsTable, with_retries
from reelflow.sources.states import StateStore, compact_into
from reelflow.sources.tables import read_source

from .helpers import rows_of


def test_event_table_rerun_and_second_input(spark, sf_small):
    events = read_source(spark, sf_small, "view_events")
    table = EventTable(new_run_dir(spark, "t-events"))
    first_days = events.where(F.col("timestamp") < F.lit(dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)))
    later_days = events.exceptAll(first_days)
    table.write(first_days)
    once = rows_of(table.events(spark))
    table.write(first_days)
    assert rows_of(table.events(spark)) == once
    table.write(later_days)
    assert table.events(spark).count() == events.count()
    assert table.events(spark).select(*S.EVENT_COLUMNS).exceptAll(events).count() == 0


def test_event_table_files_are_sorted_by_user_then_time(spark, sf_small):
    table = EventTable(new_run_dir(spark, "t-sorted"))
    table.write(read_source(spark, sf_small, "view_events"))
    files = spark.read.parquet(table.path).withColumn("f", F.input_file_name())
    for f in [r[0] for r in files.select("f").distinct().limit(5).collect()]:
        rows = [(r["user_id"], r["timestamp"]) for r in spark.read.parquet(f).collect()]
        assert rows == sorted(rows)


def test_init_tables_twice(spark, sf_small):
    root = new_run_dir(spark, "t-init")
    locations = {name: f"{root}/{name}" for name in tables.TABLE_NAMES}
    first = dict(tables.init_tables(spark, locations).collect())
    second = dict(tables.init_tables(spark, locations).collect())
    assert all(first.values()) and not any(second.values())
    assert MetricsTable(locations["daily_metrics"]).read(spark).count() == 0
    assert all(spark.read.parquet(path).count() == 0 for path in locations.values())
    job, again = (dict(tables.init_tables_job(spark, sf_small).collect()) for _ in range(2))
    assert job == {n: n == "user_sketch_states" for n in tables.TABLE_NAMES} and not any(again.values())


def test_upsert_replaces_only_written_keys(spark, sf_small):
    table = tables.seeded_metrics_table(spark, sf_small)
    before = {(r[0], r[1]): r for r in table.read(spark).collect()}
    events = read_source(spark, sf_small, "view_events")
    updates = report.metric_rows(report.daily_report(events))
    c = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    table.upsert(updates, c)
    after = {(r[0], r[1]): r for r in table.read(spark).collect()}
    written = {(r[0], r[1]): r[2] for r in updates.collect()}
    assert set(after) == set(before) | set(written)
    for key, row in after.items():
        if key in written:
            assert row["value"] == written[key] and row["computed_at"].year == 2030
        else:
            assert row == before[key]
    table.upsert(updates, c)
    assert {(r[0], r[1]): r for r in table.read(spark).collect()} == after


def test_upsert_rejects_duplicate_keys(spark):
    table = MetricsTable(new_run_dir(spark, "t-dup"))
    rows = spark.createDataFrame([(dt.date(2024, 4, 1), "dau", "1.0"), (dt.date(2024, 4, 1), "dau", "2.0")],
                                 "metric_date date, metric_name string, value string")
    with pytest.raises(DuplicateKeyError):
        table.upsert(rows)
    assert not table.exists(spark)


def test_retry_waits_then_succeeds():
    calls, waits = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise OSError("write failed")
        return "ok"

    assert with_retries(flaky, retries=3, first_wait=1.0, sleep=waits.append) == "ok"
    assert waits == [1.0, 2.0]
    waits.clear()
    attempts = []

    def down():
        attempts.append(1)
        raise OSError("down")

    with pytest.raises(OSError):
        with_retries(down, retries=3, sleep=waits.append)
    assert len(attempts) == 4 and waits == [1.0, 2.0, 4.0]


def test_merge_statement_upserts_on_the_key():
    from reelflow.sources.metrics_store import merge_statement
    sql = merge_statement("daily_metrics", "daily_metrics_staging")
    assert "ON CONFLICT (metric_date, metric_name) DO UPDATE" in sql
    assert "SET value = EXCLUDED.value, computed_at = EXCLUDED.computed_at" in sql


def test_compaction_twice_changes_nothing(spark, sf_small):
    movies = read_source(spark, sf_small, "movie_view_states")
    types = read_source(spark, sf_small, "type_count_states")
    watch = read_source(spark, sf_small, "watch_time_states")
    target = new_run_dir(spark, "t-compact")
    paths = compact_into(spark, movies, types, watch, target)
    once = rows_of(spark.read.parquet(paths["type_count_states"]))
    compact_into(spark, movies, types, watch, target)
    assert rows_of(spark.read.parquet(paths["type_count_states"])) == once
    merged = rows_of(rollups.merge_watch_time(watch))
    compacted = spark.read.parquet(paths["watch_time_states"])
    assert rows_of(rollups.merge_watch_time(compacted)) == merged


def test_backfill_rerun_never_doubles(spark, sf_small):
    events = read_source(spark, sf_small, "view_events")
    store = StateStore(new_run_dir(spark, "t-backfill"))
    backfill_states(events, store)
    backfill_states(events, store)
    merged = rollups.merge_type_counts(store.read(spark, "type_count_states"))
    direct = rollups.merge_type_counts(rollups.type_count_state(events))
    assert rows_of(merged) == rows_of(direct)
    dau = rows_of(rollups.merge_user_sketches(store.read(spark, "user_sketch_states")))
    from reelflow.operators import daily
    assert dau == rows_of(daily.daily_active_users(events))


def test_history_load_rerun_and_second_load(spark, sf_small):
    root = new_run_dir(spark, "t-history")
    table = EventTable(f"{root}/events", by_batch=True)
    store = StateStore(f"{root}/states")
    msgs = read_source(spark, sf_small, "json_messages")
    first, second = msgs.where(F.col("topic_partition") == 0), msgs.where(F.col("topic_partition") != 0)
    publishing.load_history(spark, first, table, store, f"{root}/q", -10)
    n1 = table.events(spark).count()
    publishing.load_history(spark, first, table, store, f"{root}/q", -10)
    assert table.events(spark).count() == n1
    publishing.load_history(spark, second, table, store, f"{root}/q", -11)
    all_rows = table.events(spark)
    whole = publishing.load_event_history(spark, sf_small)
    assert rows_of(all_rows) == rows_of(whole)
    merged = rollups.merge_movie_views(store.read(spark, "movie_view_states"))
    assert rows_of(merged) == rows_of(rollups.merge_movie_views(rollups.movie_view_state(all_rows)))


def test_sketch_compaction_keeps_the_estimate(spark, sf_small):
    events = read_source(spark, sf_small, "view_events")
    parts = events.randomSplit([0.5, 0.5], seed=3)
    sketches = rollups.user_sketch_state(parts[0]).unionByName(rollups.user_sketch_state(parts[1]))
    movies = read_source(spark, sf_small, "movie_view_states")
    types = read_source(spark, sf_small, "type_count_states")
    watch = read_source(spark, sf_small, "watch_time_states")
    paths = compact_into(spark, movies, types, watch, new_run_dir(spark, "t-sk"), sketches)
    compacted = spark.read.parquet(paths["user_sketch_states"])
    from reelflow.operators import daily
    assert rows_of(rollups.merge_user_sketches(compacted)) == rows_of(daily.daily_active_users(events))


def test_event_day_compaction(spark, sf_small):
    from reelflow.sources.event_table import compact_days
    events = read_source(spark, sf_small, "view_events")
    root = new_run_dir(spark, "t-ecompact")
    streamed = EventTable(f"{root}/streamed", by_batch=True)
    halves = events.randomSplit([0.5, 0.5], seed=2)
    streamed.write(halves[0], 0, cluster=False)
    streamed.write(halves[1], 1, cluster=False)
    compacted = EventTable(f"{root}/compacted")
    compact_days(spark, streamed, compacted)
    once = rows_of(compacted.events(spark))
    assert once == rows_of(streamed.events(spark))
    compact_days(spark, streamed, compacted, days=[dt.date(2024, 4, 2)])
    assert rows_of(compacted.events(spark)) == once


def test_tables_registered_in_the_catalog(spark, sf_small):
    root = new_run_dir(spark, "t-catalog")
    events = EventTable(f"{root}/view_events")
    events.write(read_source(spark, sf_small, "view_events"))
    store = StateStore(f"{root}/states")
    backfill_states(read_source(spark, sf_small, "view_events"), store)
    names = tables.register_catalog_tables(spark, {"view_events": events.path,
                                                   "movie_view_states": store.path("movie_view_states")},
                                           prefix="catalog_")
    assert names == ["catalog_view_events", "catalog_movie_view_states"]
    n = spark.sql("SELECT count(*) AS n FROM catalog_view_events WHERE date = DATE'2024-04-02'").first()["n"]
    assert n == events.events(spark).where("date = DATE'2024-04-02'").count() > 0
    views = spark.sql("SELECT sum(views_count) AS v FROM catalog_movie_view_states").first()["v"]
    assert views == read_source(spark, sf_small, "view_events").where("event_type = 'VIEW_STARTED'").count()
    spark.sql("DROP TABLE catalog_view_events")
    spark.sql("DROP TABLE catalog_movie_view_states")


def test_refresh_from_states_equals_refresh_from_events(spark, sf_small):
    events = read_source(spark, sf_small, "view_events")
    store = StateStore(new_run_dir(spark, "t-refresh-states"))
    backfill_states(events, store)
    days = [dt.date(2024, 4, 2), dt.date(2024, 4, 9), dt.date(2031, 1, 1)]
    from_events = MetricsTable(new_run_dir(spark, "t-rf-e"))
    from_states = MetricsTable(new_run_dir(spark, "t-rf-s"))
    a = rows_of(tables.refresh(spark, events, from_events, days))
    b = rows_of(tables.refresh(spark, None, from_states, days, states=store))
    assert a == b

    def values(t):
        return {(r[0], r[1]): r[2] for r in t.read(spark).collect()}

    assert values(from_events) == values(from_states)
