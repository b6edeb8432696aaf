"""Scheduled metric runs over a growing topic."""

import datetime as dt
import random

from pyspark.sql import functions as F

from reelflow.functions.timeexpr import utc_day
from reelflow.operators import report
from reelflow.plans import tables
from reelflow.session import new_run_dir
from reelflow.sources import messages as M
from reelflow.sources.tables import read_source


def test_replay_equals_one_run_after_another(spark, sf_small):
    # Made-up arrivals: all messages come within two days, many of them before their event's time.
    place = F.pmod(F.xxhash64("topic_partition", "msg_offset"), F.lit(2)).cast("int")
    arrived = F.timestamp_seconds(F.lit(1_712_750_400) + place * 86_400)
    path = new_run_dir(spark, "t-arrivals")
    read_source(spark, sf_small, "topic_messages").withColumn("arrived_at", arrived).write.parquet(path)
    messages = spark.read.parquet(path)

    replayed = tables.seeded_metrics_table(spark, sf_small)
    tables.replay_schedule(messages, replayed)

    stepwise = tables.seeded_metrics_table(spark, sf_small)
    for day in (dt.date(2024, 4, 10) + dt.timedelta(days=n) for n in range(2)):
        known = messages.where(utc_day(F.col("arrived_at")) <= F.lit(day))
        events = M.stored_events(M.normalize_wire_time(M.classify_avro_messages(known)))
        tables.refresh(spark, events, stepwise, [day - dt.timedelta(days=1)])

    def values(table):
        return {(r.metric_date, r.metric_name): r.value for r in table.read(spark).collect()}

    assert values(replayed) == values(stepwise)


def test_each_day_is_reported_as_its_run_knows_it(spark):
    rng, first = random.Random(3), dt.date(2024, 4, 1)
    rows = []
    for _ in range(400):  # made-up events, some of which arrive days before or after their own time
        day = rng.randrange(10)
        at = dt.datetime(2024, 4, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        rows.append((f"u{rng.randrange(12)}", f"m{rng.randrange(9)}", rng.choice(["VIEW_STARTED", "VIEW_FINISHED"]), at,
                     rng.randrange(100), first + dt.timedelta(days=day), first + dt.timedelta(days=max(day + rng.choice([0, 0, 1, 2, -7]), 0))))
    events = spark.createDataFrame(rows, "user_id string, movie_id string, event_type string, timestamp timestamp, "
                                         "progress_seconds int, date date, known_on date").cache()
    days = [first + dt.timedelta(days=n) for n in (0, 1, 2, 11)]
    found = {r.date: r for r in report.next_day_report(events, report.days_frame(spark, days)).collect()}
    for day in days:
        known = events.where(F.col("known_on") <= F.lit(day + dt.timedelta(days=1)))
        expected = report.daily_report(known, report.days_frame(spark, [day])).first()
        assert found[day].asDict() == expected.asDict()
    assert any(r.retention_d1 > 0 for r in found.values()) and any(r.retention_d7 > 0 for r in found.values())


def test_registered_days_and_columns(spark, sf_odd):
    found = tables.scheduled_metrics_runs(spark, sf_odd)
    assert found.columns == [c for c in report.metrics_wide(read_source(spark, sf_odd, "daily_metrics")).columns
                             if c != "last_computed_at"]
    days = {r[0] for r in read_source(spark, sf_odd, "topic_messages").select(
        F.date_sub(utc_day(F.col("arrived_at")), 1)).distinct().collect()}
    rows = {r.metric_date: r for r in found.collect()}
    assert days and all(None not in tuple(rows[d]) for d in days)
