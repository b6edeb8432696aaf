"""Publishing jobs: synthetic load, validated publish requests, and loading
history into the event table."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators.partitioning import sequence_within
from ..operators.synthetic import synthetic_sessions as generate
from ..session import enable_checkpoints, new_run_dir
from ..sources import messages as M
from ..sources import requests as R
from ..sources.event_table import EventTable
from ..sources.states import StateStore
from ..sources.tables import read_source, write_partitioned
from ..sources.topic import KafkaTopic, RepeatableTopic, TopicFolder
from ..streaming.ingest import IngestTables, classify, start_ingest
from ..streaming.sources import table_stream
from .messages import ENRICH_REQUESTS_SQL, JSON_STORED_EVENTS_SQL


def _span(events: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """Earliest and latest event time as UTC datetimes (epoch seconds are taken in Spark,
    so the Python process time zone does not matter)."""
    row = events.agg(F.unix_seconds(F.min("timestamp")).alias("lo"),
                     F.unix_seconds(F.max("timestamp")).alias("hi")).first()
    return (dt.datetime.fromtimestamp(row["lo"], dt.timezone.utc),
            dt.datetime.fromtimestamp(row["hi"], dt.timezone.utc))


def synthetic_sessions(spark: SparkSession, source_dir: str, users: int = 3, sessions_per_user: int = 2,
                       seed: int = 7) -> DataFrame:
    """Synthetic sessions whose first events fall inside the landed events' time span."""
    lo, hi = _span(read_source(spark, source_dir, "view_events"))
    return generate(spark, users, sessions_per_user, seed, lo, hi)


def generate_and_publish_sessions(spark: SparkSession, source_dir: str, users: int | None = None,
                                  sessions_per_user: int = 2, seed: int = 7) -> DataFrame:
    """Generate sessions for as many users as have landed (unless ``users`` is given), encode them
    as framed Avro and publish them keyed by user; returns the messages as written."""
    enable_checkpoints(spark)
    events = read_source(spark, source_dir, "view_events")
    lo, hi = _span(events)
    if users is None:
        users = events.agg(F.count_distinct("user_id")).first()[0]
    generated = generate(spark, users, sessions_per_user, seed, lo, hi)
    rows = generated.select("user_id", "timestamp", "event_id",
                            F.encode("user_id", "UTF-8").alias("msg_key"),
                            M.avro_value().alias("msg_value"))
    topic = TopicFolder(new_run_dir(spark, "topic"))
    return topic.publish(spark, rows, "user_id", ["timestamp", "user_id", "event_id"])


def _accept(requests: DataFrame, rejects_path: str) -> DataFrame:
    """Accepted requests; the others are written with a reason."""
    classified = R.classify_requests(requests)
    write_partitioned(R.rejection_rows(classified), rejects_path, ["received_date"], mode="append")
    return classified.where(F.col("accepted"))


def _request_messages(accepted: DataFrame, schema_id: int) -> DataFrame:
    """Keyed Avro messages of accepted requests, with the columns that order them."""
    return R.enrich(accepted, keep=["received_at", "batch_pos"]).select(
        "request_id", "user_id", "received_at", "batch_pos", F.encode("user_id", "UTF-8").alias("msg_key"),
        M.avro_value(schema_id, timestamp_text=F.col("timestamp")).alias("msg_value"))


def publish_requests(spark: SparkSession, requests: DataFrame, topic: TopicFolder | KafkaTopic, rejects_path: str,
                     schema_id: int = S.WIRE_SCHEMA_ID) -> DataFrame:
    """Validate, enrich, encode and publish; returns one receipt per accepted request.

    Rejected requests (and whole batches with an invalid member) are written
    with a reason and publish nothing.  Receipts are built only after the
    publish has been written; event ids are name-based on the request id, so
    the receipts and the published messages carry the same ids.
    """
    enable_checkpoints(spark)
    accepted = _accept(requests, rejects_path)
    rows = _request_messages(accepted, schema_id)
    topic.publish(spark, rows, "user_id", ["received_at", "request_id", "batch_pos"])
    return R.enrich(accepted).select("request_id", "event_id", F.lit("published").alias("status"))


PUBLISH_EVENT_REQUESTS_SQL = ENRICH_REQUESTS_SQL.replace(
    "SELECT * FROM w", "SELECT request_id, event_id, 'published' AS status FROM w")


def publish_event_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "publish")
    return publish_requests(spark, read_source(spark, source_dir, "event_requests"),
                            TopicFolder(f"{root}/topic"), f"{root}/rejects")


def publish_numbered(spark: SparkSession, requests: DataFrame, topic: RepeatableTopic, rejects_path: str, publish_no: int,
                     schema_id: int = S.WIRE_SCHEMA_ID) -> DataFrame:
    """Publish requests so that the same call can be repeated after any failure.

    Rejected requests are written with a reason, once however often the call is
    repeated.  Returns a receipt per accepted request that names the stored
    message: request_id, event_id, user_id, topic_partition, msg_offset.
    """
    classified = R.classify_requests(requests)
    accepted = classified.where(F.col("accepted"))
    topic.publish(spark, _request_messages(accepted, schema_id), "user_id", ["received_at", "request_id", "batch_pos"], publish_no)
    write_partitioned(R.rejection_rows(classified).withColumn("publish_no", F.lit(int(publish_no)).cast("long")), rejects_path, ["publish_no"])
    stored = M.classify_avro_messages(topic.read(spark).where(F.col("publish_no") == publish_no)).select(
        "event_id", "topic_partition", "msg_offset")
    return R.enrich(accepted).select("request_id", "event_id", "user_id").distinct().join(stored, "event_id").select(
        "request_id", "event_id", "user_id", "topic_partition", "msg_offset")


def publish_requests_to_broker(spark: SparkSession, source_dir: str, bootstrap_servers: str | None = None,
                               topic: str = "events", rejects_path: str | None = None) -> DataFrame:
    """Send accepted requests to a Kafka topic, each user's messages in the order received.

    Returns the messages with each one's place among its user's.  Without
    ``bootstrap_servers`` nothing is sent.  An unacknowledged message fails the job.
    """
    accepted = _accept(read_source(spark, source_dir, "event_requests"), rejects_path or new_run_dir(spark, "rejects"))
    messages = sequence_within(_request_messages(accepted, S.WIRE_SCHEMA_ID), "user_id",
                               ["received_at", "request_id", "batch_pos"], "user_seq", few_groups=False)
    if bootstrap_servers:
        KafkaTopic(bootstrap_servers, topic).publish(spark, messages, "user_id", ["user_seq"])
    return messages.select("request_id", "msg_key", "msg_value", "user_seq")


def publish_and_land_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish requests, ingest the topic, and return each accepted request's event as it was stored."""
    root = new_run_dir(spark, "publish-and-land")
    topic, landed = TopicFolder(f"{root}/topic"), IngestTables(f"{root}/landed")
    receipts = publish_requests(spark, read_source(spark, source_dir, "event_requests"), topic, f"{root}/rejects")
    stream = table_stream(spark, topic.path, S.AVRO_MESSAGE, max_files_per_trigger=1000)
    start_ingest(stream, "avro", landed).awaitTermination()
    return receipts.join(landed.stored_events(spark), "event_id").select("request_id", *S.EVENT_COLUMNS, "date")


def load_id_of(messages: DataFrame) -> int:
    """A batch id for a history load, negative so that it never meets a stream's.

    It follows from the positions of the messages delivered, so a rerun gets the
    same id however its path is written, and another delivery gets another.
    """
    places = F.xxhash64("topic_partition", "msg_offset", "arrived_at")
    count, mixed = messages.agg(F.count("*"), F.bit_xor(places)).first()
    return -(zlib.crc32(f"{count}:{mixed}".encode()) + 2)


def load_history(spark: SparkSession, messages: DataFrame, table: EventTable, store: StateStore,
                 quarantine_path: str, load_id: int) -> None:
    """Load wire events that carry their own times, in one batch.

    Good events go to the event table under (date, load id), so the days they
    touch keep their other rows; the load's states are rebuilt under the
    same id; rejects are written with a reason.  Rerunning the same load
    rewrites the same partitions and adds nothing.
    """
    classified = classify(messages, "json").persist()
    try:
        rejects = M.quarantine_rows(classified, "json").withColumn("batch_id", F.lit(load_id).cast("long"))
        write_partitioned(rejects, quarantine_path, ["source", "batch_id"])
        good = M.stored_events(classified)
        table.write(good, load_id)
    finally:
        classified.unpersist()
    loaded = table.read(spark).where(F.col("batch_id") == F.lit(load_id)).select(*S.EVENT_COLUMNS, "date")
    store.write_events_batch(loaded, load_id)


LOAD_EVENT_HISTORY_SQL = JSON_STORED_EVENTS_SQL


def load_event_history(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "history")
    table = EventTable(f"{root}/events", by_batch=True)
    messages = read_source(spark, source_dir, "json_messages")
    load_history(spark, messages, table, StateStore(f"{root}/states"), f"{root}/quarantine", load_id_of(messages))
    return table.events(spark)
