"""Keyed partitioning laws and the synthetic session generator."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelflow.operators.partitioning import sequence_within
from reelflow.operators.synthetic import synthetic_sessions
from reelflow.plans import messages, publishing
from reelflow.functions.avro import decode_message

from .helpers import rows_of

START = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
END = dt.datetime(2024, 5, 31, tzinfo=dt.timezone.utc)


def test_keyed_partition_laws(spark, sf_odd):
    out = messages.keyed_partition_messages(spark, sf_odd).cache()
    assert out.count() == spark.read.parquet(f"{sf_odd}/view_events.parquet").count()
    assert out.groupBy("user_id").agg(F.count_distinct("partition").alias("n")).where("n > 1").count() == 0
    per = out.groupBy("partition").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                                       F.count(F.lit(1)).alias("n"), F.count_distinct("seq").alias("d"))
    for r in per.collect():
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["d"] == r["n"]
    w = Window.partitionBy("user_id").orderBy("seq")
    later = out.withColumn("prev", F.lag("timestamp").over(w)).where(F.col("prev") > F.col("timestamp"))
    assert later.count() == 0


def test_sequence_spans_many_tasks(spark):
    df = spark.range(5000).select((F.col("id") % 2).alias("g"), (F.col("id") * 7 % 5000).alias("o"))
    out = sequence_within(df, "g", ["o"], "seq", num_partitions=7)
    for r in out.groupBy("g").agg(F.count("seq").alias("n"), F.max("seq").alias("m"),
                                  F.count_distinct("seq").alias("d")).collect():
        assert r["n"] == 2500 and r["m"] == 2499 and r["d"] == 2500
    ordered = out.withColumn("prev", F.lag("o").over(Window.partitionBy("g").orderBy("seq")))
    assert ordered.where(F.col("prev") > F.col("o")).count() == 0


def test_synthetic_laws(spark):
    users, sessions = 40, 3
    out = synthetic_sessions(spark, users, sessions, 11, START, END).cache()
    starts = out.where("event_type = 'VIEW_STARTED'").count()
    assert starts == users * sessions == out.where("event_type = 'VIEW_FINISHED'").count()
    assert out.select("event_id").distinct().count() == out.count()
    assert out.select("user_id").distinct().count() == users
    assert out.where(~F.col("user_id").rlike("^user_[0-9a-f]{8}$")).count() == 0
    assert out.where(~F.col("movie_id").isin([f"movie_00{i}" for i in range(1, 6)])).count() == 0
    viewing = out.where("event_type != 'SEARCHED'")
    w = Window.partitionBy("session_id").orderBy("timestamp")
    seq = viewing.withColumn("prev", F.lag("timestamp").over(w)).withColumn("pp", F.lag("progress_seconds").over(w))
    assert seq.where(F.col("prev") >= F.col("timestamp")).count() == 0
    assert seq.where(F.col("pp") > F.col("progress_seconds")).count() == 0
    assert out.where("event_type = 'SEARCHED' AND progress_seconds IS NOT NULL").count() == 0
    first = viewing.groupBy("session_id").agg(F.min("timestamp").alias("t"))
    assert first.where((F.col("t") < F.lit(START)) | (F.col("t") > F.lit(END) + F.expr("INTERVAL 2 HOURS"))) \
        .count() == 0


def test_synthetic_is_independent_of_partitioning(spark):
    a = synthetic_sessions(spark, 25, 2, 5, START, END)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    try:
        b = synthetic_sessions(spark, 25, 2, 5, START, END).repartition(11)
        assert rows_of(a) == rows_of(b)
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert rows_of(a) != rows_of(synthetic_sessions(spark, 25, 2, 6, START, END))


def test_published_requests_decode_to_receipts(spark, sf_small):
    from reelflow.session import new_run_dir
    from reelflow.sources.tables import read_source
    from reelflow.sources.topic import TopicFolder
    root = new_run_dir(spark, "t-publish")
    topic = TopicFolder(f"{root}/topic")
    receipts = publishing.publish_requests(spark, read_source(spark, sf_small, "event_requests"), topic,
                                           f"{root}/rejects")
    ids = {r["event_id"] for r in receipts.collect()}
    published = topic.read(spark).collect()
    decoded = [decode_message(bytes(r["msg_value"]), 1) for r in published]
    assert all(reason is None for _, reason in decoded)
    assert {fields[0] for fields, _ in decoded} == ids and len(published) == len(ids)
    for r, (fields, _) in zip(published, decoded):
        assert bytes(r["msg_key"]).decode() == fields[1]


def test_sequence_of_identical_copies(spark):
    # Made-up hot group: 3,000 identical rows in one group next to a small one.
    df = spark.range(3010).select(F.when(F.col("id") < 3000, F.lit(0)).otherwise(F.lit(1)).alias("g"),
                                  F.lit("same").alias("o"))
    out = sequence_within(df, "g", ["o"], "seq", num_partitions=6)
    got = {r["g"]: (r["n"], r["d"], r["m"]) for r in
           out.groupBy("g").agg(F.count("seq").alias("n"), F.count_distinct("seq").alias("d"),
                                F.max("seq").alias("m")).collect()}
    assert got == {0: (3000, 3000, 2999), 1: (10, 10, 9)}
