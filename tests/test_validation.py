"""Request validation, JSON message checks and accepted time forms."""

import datetime as dt

from pyspark.sql import functions as F

from reelflow.functions.timeexpr import parse_wire_time
from reelflow.sources import messages as M
from reelflow.sources import requests as R

GOOD = '{"user_id": "u1", "movie_id": "m1", "event_type": "VIEW_STARTED", "device_type": "DESKTOP", "session_id": "s1"'


def body(extra=""):
    return GOOD + extra + "}"


def classify(spark, rows):
    df = spark.createDataFrame(rows, "request_id bigint, batch_no bigint, batch_pos int, received_at timestamp, "
                                     "body string")
    return {r["request_id"]: (r["valid"], r["accepted"]) for r in R.classify_requests(df).collect()}


def test_request_cases(spark):
    t = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    cases = {
        1: (body(), True),
        2: (body(', "progress_seconds": null'), True),
        3: (body(', "progress_seconds": -5'), True),
        4: (body(', "progress_seconds": "42"'), True),
        5: (body(', "progress_seconds": 2147483648'), False),
        6: (body(', "progress_seconds": 12.5'), False),
        7: (GOOD.replace('"VIEW_STARTED"', '"view_started"') + "}", False),
        8: (GOOD.replace('"DESKTOP"', '"SMART_TV"') + "}", False),
        9: (GOOD.replace('"user_id": "u1", ', "") + "}", False),
        10: (GOOD.replace('"u1"', '""') + "}", True),
        11: (GOOD, False),  # truncated JSON
        12: (body(', "event_id": "x", "extra": [1]'), True),
        13: (GOOD.replace('"u1"', "7") + "}", False),
        14: (GOOD.replace("VIEW_STARTED", "REWOUND") + "}", False),
        15: (body() + " garbage", False),
        16: (body() + body(), False),
        17: (body() + "}", False),
        18: ("\n " + body(', "extra": 1, "extra": 2') + " ", True),
        19: ("[" + body() + "]", False),
    }
    rows = [(k, None, None, t, v[0]) for k, v in cases.items()]
    got = classify(spark, rows)
    for k, (_, valid) in cases.items():
        assert got[k] == (valid, valid), k


def test_whole_batch_is_rejected_with_one_bad_member(spark):
    t = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    rows = [(1, 7, 0, t, body()), (2, 7, 1, t, "{bad"), (3, 8, 0, t, body()), (4, 8, 1, t, body()),
            (5, None, None, t, body()), (6, None, None, t, "{bad")]
    got = classify(spark, rows)
    assert got == {1: (True, False), 2: (False, False), 3: (True, True), 4: (True, True),
                   5: (True, True), 6: (False, False)}


def test_enriched_ids_are_stable_and_times_iso(spark):
    t = dt.datetime(2024, 4, 1, 12, 0, 0, 250, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 4, 1, 12, 0, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, None, None, t, body()), (2, None, None, t2, body())],
                               "request_id bigint, batch_no bigint, batch_pos int, received_at timestamp, body string")
    first = {r["request_id"]: r for r in R.enrich(R.classify_requests(df)).collect()}
    again = {r["request_id"]: r for r in R.enrich(R.classify_requests(df)).collect()}
    assert first[1]["event_id"] == again[1]["event_id"] != first[2]["event_id"]
    assert first[1]["timestamp"] == "2024-04-01T12:00:00.000250+00:00"
    assert first[2]["timestamp"] == "2024-04-01T12:00:01+00:00"
    assert len(first[1]["event_id"]) == 36 and first[1]["event_id"][14] == "3"


def test_json_message_checks(spark):
    base = ('{"event_id": "e", "user_id": "u\\u00e9", "movie_id": "m", "event_type": "LIKED", '
            '"timestamp": "2024-04-01T00:00:00Z", "device_type": "TV", "session_id": "s"')
    rows = [(0, 1, f"  {base}}}\n"), (0, 2, base + ', "progress_seconds": 1.5}'), (0, 3, base),
            (0, 4, base.replace('"u\\u00e9"', "null") + "}"), (0, 5, None), (0, 6, base.replace("\\u00e9", "é") + "}")]
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset bigint, msg_value string") \
        .withColumn("arrived_at", F.current_timestamp())
    got = {r["msg_offset"]: (r["reason"] is None, r["user_id"] if r["reason"] is None else None)
           for r in M.classify_json_messages(df).collect()}
    assert got == {1: (True, "ué"), 2: (False, None), 3: (False, None), 4: (False, None), 5: (False, None),
                   6: (True, "ué")}


def test_time_forms(spark):
    texts = {
        "2024-04-01T23:30:00.123456+00:00": dt.datetime(2024, 4, 1, 23, 30),
        "2024-04-01T23:30:00Z": dt.datetime(2024, 4, 1, 23, 30),
        "2024-04-01T22:30:00-05:00": dt.datetime(2024, 4, 2, 3, 30),
        "2024-04-02T01:30:00.9+03:00": dt.datetime(2024, 4, 1, 22, 30),
        "2024-04-01 10:00:00": dt.datetime(2024, 4, 1, 10, 0),
        "10:00:00": None, "01/04/2024 10:00": None, "2024-02-30T10:00:00Z": None, "2024": None,
        "2024-04-01T10:00:00.1234567Z": None,
    }
    df = spark.createDataFrame([(k,) for k in texts], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_wire_time(F.col("t")).alias("ts")).collect()}
    for text, want in texts.items():
        have = got[text]
        have = have.astimezone(dt.timezone.utc).replace(tzinfo=None) if have and have.tzinfo else have
        assert have == want, text


def test_good_and_rejected_rows_are_the_whole_input(spark, sf_odd):
    from reelflow.sources.tables import read_source
    for name, classify in (("json_messages", M.classify_json_messages), ("topic_messages", M.classify_avro_messages)):
        raw = read_source(spark, sf_odd, name)
        c = M.normalize_wire_time(classify(raw))
        assert M.good(c).count() + M.rejected(c).count() == raw.count()
        keys = M.good(c).select("topic_partition", "msg_offset").union(
            M.rejected(c).select("topic_partition", "msg_offset"))
        assert keys.exceptAll(raw.select("topic_partition", "msg_offset")).count() == 0
    requests = read_source(spark, sf_odd, "event_requests")
    classified = R.classify_requests(requests)
    assert classified.count() == requests.count()
    assert R.rejection_rows(classified).count() + classified.where("accepted").count() == requests.count()


def test_reject_reasons_add_up_to_the_rejects_report(spark, sf_odd):
    from reelflow.plans import messages
    reasons = messages.message_reject_reasons(spark, sf_odd)
    report = messages.message_rejects_report(spark, sf_odd)
    by_topic = {r["topic"]: r["n"] for r in reasons.groupBy("topic").agg(F.sum("messages").alias("n")).collect()}
    expected = {r["topic"]: r["n"] for r in report.groupBy("topic").agg(F.sum("rejected").alias("n")).collect()}
    assert by_topic == expected
    assert reasons.where(F.col("reason").isNull()).count() == 0
