"""Jobs without a SQL statement, checked by round trips and brute force."""

import datetime as dt
import json

from pyspark.sql import functions as F

from reelflow import schemas as S
from reelflow.functions.avro import decode_message
from reelflow.functions.timeexpr import parse_wire_time
from reelflow.operators import report
from reelflow.plans import messages, metrics, publishing, tables
from reelflow.sources.tables import read_source

from .helpers import rows_of


def test_metric_rows_parse_back_to_the_report(spark, sf_odd):
    rep = {r["date"]: r for r in metrics.daily_report(spark, sf_odd).collect()}
    rows = metrics.metric_rows(spark, sf_odd).collect()
    assert len(rows) == 5 * len(rep)
    for r in rows:
        day, value = rep[r["metric_date"]], json.loads(r["value"])
        if r["metric_name"] == "retention":
            assert value == {"d1": day["retention_d1"], "d7": day["retention_d7"]}
        elif r["metric_name"] == "top_movies":
            text = ",".join(f"{m['movie_id']}:{m['views']}" for m in value)
            assert text == day["top_movies"]
        else:
            assert value == day[r["metric_name"]]


def test_preview_rows_are_stored_rows(spark, sf_odd):
    preview = metrics.preview_events(spark, sf_odd)
    assert preview.count() == 10
    assert preview.exceptAll(read_source(spark, sf_odd, "view_events")).count() == 0


def test_refresh_yesterday_counts_the_target_day(spark, sf_small):
    metrics_table = tables.seeded_metrics_table(spark, sf_small)
    row = tables.refresh_yesterday(spark, sf_small, dt.date(2024, 5, 3), metrics_table).first()
    assert metrics_table.read(spark).where(F.col("metric_date") == row["date"]).count() == 5
    assert tables.refresh_yesterday(spark, sf_small).first()["processed"] == 0  # no event is from yesterday
    events = read_source(spark, sf_small, "view_events")
    start = dt.datetime.combine(row["date"], dt.time(), dt.timezone.utc)
    expected = events.where((F.col("timestamp") >= F.lit(start))
                            & (F.col("timestamp") < F.lit(start + dt.timedelta(days=1)))).count()
    assert row["processed"] == expected and row["elapsed_seconds"] > 0


def test_rejects_report_matches_brute_force(spark, sf_odd):
    got = {r["topic"]: (r["m"], r["r"]) for r in messages.message_rejects_report(spark, sf_odd)
           .groupBy("topic").agg(F.sum("messages").alias("m"), F.sum("rejected").alias("r")).collect()}
    topic = read_source(spark, sf_odd, "topic_messages")
    times = {}
    bad = 0
    decoded = [decode_message(bytes(r["msg_value"]) if r["msg_value"] is not None else None, 1)
               for r in topic.collect()]
    texts = [f[4] for f, reason in decoded if reason is None]
    if texts:
        frame = spark.createDataFrame([(t,) for t in texts], "t string")
        times = {r["t"]: r["ts"] for r in frame.select("t", parse_wire_time(F.col("t")).alias("ts")).collect()}
    for fields, reason in decoded:
        if reason is not None or times.get(fields[4]) is None:
            bad += 1
    assert got["avro"] == (topic.count(), bad)
    assert got["json"][0] == read_source(spark, sf_odd, "json_messages").count()


def test_published_synthetic_sessions_decode_back(spark, sf_small):
    published = publishing.generate_and_publish_sessions(spark, sf_small, users=7, sessions_per_user=2, seed=3)
    decoded = [decode_message(bytes(r["msg_value"]), 1) for r in published.collect()]
    assert all(reason is None for _, reason in decoded)
    lo_hi = read_source(spark, sf_small, "view_events").agg(F.min("timestamp"), F.max("timestamp")).first()
    generated = publishing.generate(spark, 7, 2, 3, lo_hi[0], lo_hi[1])
    back = spark.createDataFrame([tuple(f) for f, _ in decoded], S.WIRE_EVENT).withColumn(
        "timestamp", parse_wire_time(F.col("timestamp")))
    assert rows_of(back.select(*S.EVENT_COLUMNS)) == rows_of(generated.select(*S.EVENT_COLUMNS))


def test_every_day_report_has_five_metrics_and_one_row_per_day(spark, sf_small):
    rep = report.metric_rows(report.daily_report(read_source(spark, sf_small, "view_events")))
    per_day = rep.groupBy("metric_date").agg(F.count_distinct("metric_name").alias("n"))
    assert per_day.where("n != 5").count() == 0


def test_sketch_states_estimate_the_exact_daily_users(spark, sf_odd):
    from reelflow.plans import rollups
    states = {r["date"]: r["estimate"] for r in rollups.dau_sketch_states(spark, sf_odd).collect()}
    exact = {r["date"]: r["dau"] for r in metrics.daily_active_users(spark, sf_odd).collect()}
    assert states == exact
