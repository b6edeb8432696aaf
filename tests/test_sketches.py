"""Sketch-based counts: exact for small days, within their bounds for large ones."""

import datetime as dt

from pyspark.sql import functions as F

from reelflow.operators import cohorts, daily, rollups
from reelflow.sources.tables import read_source

from .helpers import rows_of


def test_sketches_are_exact_on_small_days(spark, sf_odd):
    events = read_source(spark, sf_odd, "view_events")
    assert rows_of(daily.daily_active_users_approx(events)) == rows_of(daily.daily_active_users(events))
    exact = {r[0]: float(r[1]) for r in cohorts.cohort_size(events).collect()}
    assert {r[0]: r[1] for r in cohorts.cohort_size_approx(events).collect()} == exact


def test_empty_user_id_counts_as_a_user(spark):
    t = dt.datetime(2024, 4, 1, 12, tzinfo=dt.timezone.utc)
    rows = [("e1", "", "m", "VIEW_STARTED", t, "TV", "s", 0), ("e2", "u", "m", "LIKED", t, "TV", "s", 0)]
    events = spark.createDataFrame(rows, "event_id string, user_id string, movie_id string, event_type string, "
                                         "timestamp timestamp, device_type string, session_id string, "
                                         "progress_seconds int")
    assert [r["dau"] for r in daily.daily_active_users_approx(events).collect()] == [2.0]


def test_large_day_within_one_percent_and_merge_of_batches(spark):
    n = 300_000
    t = dt.datetime(2024, 4, 1, 12, tzinfo=dt.timezone.utc)
    events = spark.range(n * 2).select(
        F.lit("e").alias("event_id"), F.concat(F.lit("user_"), (F.col("id") % n).cast("string")).alias("user_id"),
        F.lit("m").alias("movie_id"), F.lit("VIEW_STARTED").alias("event_type"), F.lit(t).alias("timestamp"),
        F.lit("TV").alias("device_type"), F.lit("s").alias("session_id"), F.lit(0).alias("progress_seconds"),
        (F.col("id") % 3).alias("batch"))
    est = daily.daily_active_users_approx(events).first()["dau"]
    assert abs(est - n) / n < 0.01
    states = rollups.user_sketch_state(events.where("batch = 0")).unionByName(
        rollups.user_sketch_state(events.where("batch = 1"))).unionByName(
        rollups.user_sketch_state(events.where("batch = 2")))
    merged = rollups.merge_user_sketches(states).first()["dau"]
    assert abs(merged - n) / n < 0.01
    cohort = cohorts.cohort_size_approx(events).first()["cohort_size"]
    assert abs(cohort - n) / n < 0.02


def test_retention_from_sketches_of_batches_within_the_stated_error(spark):
    """60 days of 8,000 starters each; between 1% and 60% of them come back, and sketches keep about 1,024."""
    start, size, k = dt.datetime(2024, 4, 1, 12, tzinfo=dt.timezone.utc), 8000, 1024
    first = 3200 * F.col("day") + 40 * F.col("day") * (F.col("day") - 1)  # users are a ring on which each day moves on further
    events = spark.range(60 * size).select((F.col("id") / size).cast("int").alias("day"), (F.col("id") % size).alias("n")).select(
        F.concat(F.lit("u"), ((F.col("n") + first) % 40_000).cast("string")).alias("user_id"),
        F.timestamp_add("DAY", F.col("day"), F.lit(start)).alias("timestamp"), F.lit("VIEW_STARTED").alias("event_type"),
        F.lit("m").alias("movie_id"), F.lit(0).alias("progress_seconds"), (F.col("n") % 2).alias("batch"))
    sketches = cohorts.starter_sketches(events.where("batch = 0"), 10).unionByName(cohorts.starter_sketches(events, 10))
    exact = {r.date: r for r in cohorts.retention(events).collect()}
    found = cohorts.retention_from_sketches(sketches, 10).collect()
    assert len(found) == 60 and len({round(r.d1, 2) for r in exact.values()}) > 20
    for r in found:
        for name in ("d1", "d7"):
            true = exact[r.date][name]
            assert abs(r[name] - true) < 4.5 * (true * (1 - true) / k) ** .5 + 1 / k, (r, exact[r.date])
