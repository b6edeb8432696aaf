"""Avro framing: golden bytes, round trips and every kind of bad message."""

import pytest
from pyspark.sql import functions as F

from reelflow import schemas as S
from reelflow.functions.avro import decode_message
from reelflow.sources import messages as M
from reelflow.sources.tables import read_source

GOLDEN_BODY = ("04 6531 04 7531 04 6d31 02 32 323032342d30332d30315431313a30303a30302b30303a3030 "
               "04 04 7331 02 a038").replace(" ", "")
HEADER = "0000000001"


def wire_row(progress=3600):
    return ("e1", "u1", "m1", "VIEW_FINISHED", "2024-03-01T11:00:00+00:00", "TV", "s1", progress)


def test_encode_matches_golden_bytes(spark):
    df = spark.createDataFrame([wire_row(), wire_row(None)], S.WIRE_EVENT)
    out = [bytes(r[0]) for r in df.select(M.avro_value(timestamp_text=F.col("timestamp"))).collect()]
    assert out[0].hex() == HEADER + GOLDEN_BODY
    assert out[1].hex() == HEADER + GOLDEN_BODY[:-6] + "00"


def test_decode_golden_and_broken_messages():
    good = bytes.fromhex(HEADER + GOLDEN_BODY)
    assert decode_message(good, 1) == (list(wire_row()), None)
    cases = {
        None: "null value",
        b"": "empty value",
        b"{" + good[1:]: "bad magic byte",
        bytes.fromhex("0000000002") + good[5:]: "unknown schema id",
        good[:-1]: "truncated progress_seconds",
        good[:13]: "truncated movie_id",
        good[:20]: "truncated timestamp",
        good + b"\x00": "trailing bytes",
        good[:5] + bytes.fromhex(GOLDEN_BODY.replace("6d31 02".replace(" ", ""), "6d31 0e".replace(" ", ""))):
            "event_type index out of range",
    }
    for value, reason in cases.items():
        assert decode_message(value, 1)[1] == reason


def test_large_and_negative_progress_round_trip():
    for n in (0, -1, 63, 64, -65, 2147483647, -2147483648):
        body = bytes.fromhex(HEADER + GOLDEN_BODY[:-6])
        # re-encode the progress with the generic zig-zag rule
        zz = (n << 1) ^ (n >> 63)
        var = bytearray()
        while True:
            if zz < 0x80:
                var.append(zz)
                break
            var.append((zz & 0x7F) | 0x80)
            zz >>= 7
        assert decode_message(body + b"\x02" + bytes(var), 1)[0][-1] == n


def test_events_round_trip_through_avro(spark, sf_odd):
    events = read_source(spark, sf_odd, "view_events")
    encoded = M.encode_avro_messages(events).select(
        F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("msg_offset"),
        "msg_key", "msg_value", F.current_timestamp().alias("arrived_at"))
    decoded = M.normalize_wire_time(M.classify_avro_messages(encoded))
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    back = decoded.select(*S.EVENT_COLUMNS)
    expected = events.where(M.encodable(events)).select(*S.EVENT_COLUMNS)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_topic_decode_matches_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    raw = read_source(spark, path, "topic_messages")
    got = {(r["topic_partition"], r["msg_offset"]): r["reason"]
           for r in M.classify_avro_messages(raw).select("topic_partition", "msg_offset", "reason").collect()}
    for r in raw.collect():
        value = bytes(r["msg_value"]) if r["msg_value"] is not None else None
        assert got[(r["topic_partition"], r["msg_offset"])] == decode_message(value, 1)[1]


def test_vectorized_decoder_matches_row_decoder_on_damaged_messages():
    import random

    import pyarrow as pa

    from reelflow.functions.avro import decode_arrow_values

    rng = random.Random(5)
    good = bytes.fromhex(HEADER + GOLDEN_BODY)
    long_user = bytes.fromhex(HEADER) + b"\x04e1" + b"\x80\x03" + b"u" * 192 + good[11:]
    samples = [good, long_user, None, b"", b"\x00\x00", good[:-3] + b"\x02\xff\xff\xff\xff\x0f"]
    # Made-up damaged messages: cut at every length, single-byte changes, an over-long varint and bad UTF-8.
    samples += [good[:k] for k in range(len(good))]
    for _ in range(400):
        b = bytearray(rng.choice([good, long_user]))
        b[rng.randrange(5, len(b))] = rng.randrange(256)
        samples.append(bytes(b))
    samples.append(good[:5] + b"\x84\x80\x80\x80\x80\x80\x80\x80\x80\x00" + good[7:])
    samples.append(good[:5] + b"\x04\xff\xfe" + good[8:])
    arrays, reasons = decode_arrow_values(pa.array(samples, type=pa.binary()), 1)
    columns = [a.to_pylist() for a in arrays]
    for i, value in enumerate(samples):
        fields, reason = decode_message(value, 1)
        assert reasons[i] == reason, (i, value)
        assert [c[i] for c in columns] == fields, (i, value)
    assert decode_message(long_user, 1)[0][1] == "u" * 192
