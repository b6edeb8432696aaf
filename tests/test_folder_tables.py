"""Tables stored as folders of several files give the same results as single files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelflow import schemas as S
from reelflow.plans import publishing, streams
from reelflow.session import new_run_dir
from reelflow.sources.states import StateStore
from reelflow.sources.tables import read_source
from reelflow.sources.topic import KafkaTopic
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def folder(spark, sf_small):
    root = new_run_dir(spark, "t-folders")
    for name in ("view_events", "topic_messages", "json_messages", "daily_metrics"):
        read_source(spark, sf_small, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", ["stream_rollup_states", "stream_daily_active_users", "ingest_avro_stream",
                                 "ingest_json_stream", "late_event_daily_counts"])
def test_streams_read_folders_in_several_batches(spark, sf_small, folder, job):
    one, several = getattr(streams, job)(spark, sf_small), getattr(streams, job)(spark, folder, files_per_batch=1)
    assert rows_of(one) == rows_of(several) != []


def test_refresh_stream_reads_folders(spark, sf_small, folder):
    one, several = streams.stream_refresh_metrics(spark, sf_small), streams.stream_refresh_metrics(
        spark, folder, files_per_batch=1)
    keys = ["metric_date", "metric_name", "value"]
    assert rows_of(one.select(*keys)) == rows_of(several.select(*keys))


def test_second_ingest_lands_only_new_files(spark, sf_small):
    root, source = new_run_dir(spark, "t-again"), new_run_dir(spark, "t-topic")
    halves = read_source(spark, sf_small, "topic_messages").randomSplit([.5, .5], 1)
    counts = []
    for half in [*halves, halves[0].limit(0)]:
        half.write.mode("append").parquet(f"{source}/topic_messages.parquet")
        counts.append(streams.ingest_avro_stream(spark, source, root).count())
    assert 0 < counts[0] < counts[1] == counts[2] == streams.ingest_avro_stream(spark, sf_small).count()


def test_one_large_day_is_written_by_several_tasks(spark):
    store = StateStore(new_run_dir(spark, "t-day"))
    users = spark.range(300_000).select(F.lit(dt.date(2024, 5, 1)).alias("date"), F.md5(F.col("id").cast("string")).alias("user_id"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):  # a replay changes nothing
            store.write_batch({"user_set_states": users}, 1)
            rows = store.read(spark, "user_set_states")
            assert rows.count() == 300_000 and rows.select(F.input_file_name()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_history_loads_are_told_apart_by_content(spark, sf_small, folder):
    messages = read_source(spark, sf_small, "json_messages")
    assert publishing.load_id_of(messages) == publishing.load_id_of(read_source(spark, f"{folder}/", "json_messages"))
    assert publishing.load_id_of(messages) != publishing.load_id_of(messages.where("msg_offset % 2 = 0"))


def test_kafka_rows_keep_each_users_order(spark, sf_small):
    events = read_source(spark, sf_small, "view_events").select("user_id", "timestamp")
    sent = KafkaTopic("broker:9092", "events").ordered(events, "user_id", ["timestamp"])
    rows = sent.withColumn("task", F.spark_partition_id()).collect()
    last = {}
    for r in rows:
        task, time = last.get(r["user_id"], (r["task"], r["timestamp"]))
        assert task == r["task"] and time <= r["timestamp"]
        last[r["user_id"]] = r["task"], r["timestamp"]
