"""Publish -> topic -> streaming ingest -> lookups: the service's own three scenarios, plus ad-hoc SQL."""

import datetime as dt
import json

from reelflow import schemas as S
from reelflow.plans import publishing
from reelflow.session import new_run_dir
from reelflow.sources.tables import adhoc_sql, register_views
from reelflow.sources.topic import TopicFolder
from reelflow.streaming.ingest import IngestTables, start_ingest
from reelflow.streaming.sources import table_stream


def requests_frame(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, batch_no bigint, batch_pos int, received_at timestamp, "
                                       "body string")


def test_single_invalid_and_batch_requests_land(spark):
    # Made-up requests: one alone, one of an unknown type, and two sent together.
    t = dt.datetime(2024, 5, 2, 9, 30, 15, 123456, tzinfo=dt.timezone.utc)
    single = {"user_id": "ada", "movie_id": "night-train", "event_type": "VIEW_STARTED", "device_type": "TV",
              "session_id": "evening", "progress_seconds": 0}
    invalid = dict(single, event_type="REWOUND")
    first = dict(single, user_id="bo", device_type="TABLET", session_id="lunch")
    second = dict(first, event_type="VIEW_FINISHED", progress_seconds=3600)
    rows = [(1, None, None, t, json.dumps(single)), (2, None, None, t, json.dumps(invalid)),
            (3, 9, 0, t, json.dumps(first)), (4, 9, 1, t + dt.timedelta(seconds=1), json.dumps(second))]
    root = new_run_dir(spark, "t-e2e")
    topic = TopicFolder(f"{root}/topic")
    receipts = {r["request_id"]: r for r in
                publishing.publish_requests(spark, requests_frame(spark, rows), topic, f"{root}/rejects").collect()}
    assert set(receipts) == {1, 3, 4} and {r["status"] for r in receipts.values()} == {"published"}

    tables = IngestTables(f"{root}/ingest")
    start_ingest(table_stream(spark, topic.path, S.AVRO_MESSAGE), "avro", tables).awaitTermination()
    stored = {r["event_id"]: r for r in tables.stored_events(spark).collect()}
    landed = stored[receipts[1]["event_id"]]
    for k, v in single.items():
        assert landed[k] == v
    assert landed["timestamp"].replace(tzinfo=None) == dt.datetime(2024, 5, 2, 9, 30, 15)
    assert {receipts[3]["event_id"], receipts[4]["event_id"]} <= set(stored)
    assert stored[receipts[4]["event_id"]]["progress_seconds"] == 3600
    assert len(stored) == 3


def test_adhoc_sql_with_bound_parameters(spark, sf_small):
    register_views(spark, sf_small)
    day = dt.date(2024, 4, 2)
    got = adhoc_sql(spark, "SELECT count(*) AS n FROM view_events WHERE date = :d", {"d": day}).first()["n"]
    direct = spark.read.parquet(f"{sf_small}/view_events.parquet").where(
        f"timestamp >= timestamp'2024-04-02 00:00:00+00:00' AND timestamp < timestamp'2024-04-03 00:00:00+00:00'"
    ).count()
    assert got == direct
    preview = adhoc_sql(spark, "SELECT * FROM view_events LIMIT 10")
    assert preview.count() == 10


def test_kafka_rows_map_to_the_message_layout(spark):
    from reelflow.sources import messages as M
    from reelflow.streaming.sources import messages_from_kafka
    t = dt.datetime(2024, 4, 1, 8, tzinfo=dt.timezone.utc)
    body = ('{"event_id": "e", "user_id": "u", "movie_id": "m", "event_type": "LIKED", '
            '"timestamp": "2024-04-01T07:59:00Z", "device_type": "TV", "session_id": "s"}')
    # Made-up rows in the shape of Kafka source records.
    raw = spark.createDataFrame([(b"u", body.encode(), "movie-events", 2, 41, t, 0)],
                                "key binary, value binary, topic string, partition int, offset bigint, "
                                "timestamp timestamp, timestampType int")
    messages = messages_from_kafka(raw, value_as_text=True)
    assert messages.columns == ["topic_partition", "msg_offset", "msg_key", "msg_value", "arrived_at"]
    stored = M.stored_events(M.normalize_wire_time(M.classify_json_messages(messages))).collect()
    assert [(r["event_id"], r["date"]) for r in stored] == [("e", dt.date(2024, 4, 1))]
