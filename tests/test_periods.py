"""Period reports come from states that several batches wrote, replays included."""

import datetime as dt

from pyspark.sql import functions as F

from reelflow.operators.rollups import user_set_state
from reelflow.plans import metrics
from reelflow.plans.periods import PeriodStates, period_report
from reelflow.session import new_run_dir
from reelflow.sources.tables import read_source
from reelflow.sources.user_bitmaps import UserBitmaps, count_users

from .helpers import rows_of


def test_batches_and_replays_give_the_report_of_the_whole(spark, sf_odd):
    events = read_source(spark, sf_odd, "view_events")
    states = PeriodStates(new_run_dir(spark, "period-states"))
    part = F.pmod(F.hash("event_id", "timestamp"), F.lit(3))
    for batch in (1, 0, 2, 1):
        states.add(events.where(part == batch), batch)
    assert rows_of(states.report(spark)) == rows_of(period_report(spark, sf_odd))


def test_one_day_is_that_days_report(spark, sf_small):
    days = [r.date for r in metrics.daily_report(spark, sf_small).select("date").collect()]
    found = period_report(spark, sf_small, [(d, d) for d in days]).drop("first_date").select(
        F.col("last_date").alias("date"), "processed", F.col("active_users").cast("double").alias("dau"), "avg_watch_time_seconds",
        "view_conversion", F.col("retention").alias("retention_d1"), "top_movies")
    assert rows_of(found) == rows_of(metrics.daily_report(spark, sf_small).select(found.columns))


def test_period_without_events(spark, sf_small):
    day = dt.date(1999, 1, 1)
    assert rows_of(period_report(spark, sf_small, [(day, day)])) == [(day, day, 0, 0, 0.0, 0.0, 0.0, "")]


def test_bitmaps_are_smaller_than_user_lists(spark):
    users = spark.range(60000).selectExpr(
        "concat('user_', lower(lpad(hex(xxhash64(id)), 16, '0'))) AS user_id", "'LIKED' AS event_type",
        "timestamp_seconds(1711972800 + 86400 * (id % 3)) AS timestamp")
    users = users.unionByName(users.withColumn("timestamp", F.lit("2024-04-05").cast("timestamp")))
    bitmaps = UserBitmaps(new_run_dir(spark, "user-bitmaps"))
    bitmaps.add(users, 0)
    stored = bitmaps.read(spark)
    assert [r.users for r in count_users(stored, ["date"]).orderBy("date").collect()] == [20000, 20000, 20000, 60000]
    assert count_users(stored.withColumn("all", F.lit(1)), ["all"]).first().users == 60000
    listed = user_set_state(users).agg(F.sum(F.length("user_id") + 4)).first()[0]
    assert stored.agg(F.sum(F.length("users"))).first()[0] * 50 < listed
