"""Generated JSON messages: decoding and time normalization agree with the DuckDB statement."""

import datetime as dt
import json

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelflow.plans.messages import JSON_STORED_EVENTS_SQL
from reelflow.sources import messages as M

from .helpers import normalize

# Made-up field values, good and damaged.
TEXT = st.sampled_from(["e1", "user_1", "", "ü", "a\"b", "x y"])
VALUE = st.one_of(TEXT, st.none(), st.integers(-5, 5), st.just(1.5), st.just(True), st.just([1]))
GOOD_TIMES = ["2024-04-01T10:00:00+00:00", "2024-04-01T23:30:00.123456Z", "2024-04-02T01:00:00+03:00",
              "2024-04-01 12:00:00", "2024-04-01T10:00:00.5-05:00"]
TIMES = st.sampled_from(GOOD_TIMES * 3 + ["10:00:00", "01/04/2024 10:00", "2024-02-30T10:00:00Z",
                                          "2024-04-01T10:00:00"])
PROGRESS = st.sampled_from([0, 1, -3, 3600, 2147483647, None, "42"] * 3 + [2147483648, -2147483649, 12.5, "4x"])
ENUM_T = st.sampled_from(["VIEW_STARTED", "LIKED", "VIEW_FINISHED"] * 3 + ["view_started", "SEARCHED ", "NOPE"])
ENUM_D = st.sampled_from(["TV", "MOBILE", "TABLET"] * 3 + ["tv", "SMART_TV"])


@st.composite
def message(draw):
    obj = {}
    for name in ("event_id", "user_id", "movie_id", "session_id"):
        if draw(st.integers(0, 29)) > 0:
            obj[name] = draw(TEXT) if draw(st.integers(0, 19)) > 0 else draw(VALUE)
    if draw(st.integers(0, 29)) > 0:
        obj["timestamp"] = draw(TIMES)
    if draw(st.integers(0, 29)) > 0:
        obj["event_type"] = draw(ENUM_T)
    if draw(st.integers(0, 29)) > 0:
        obj["device_type"] = draw(ENUM_D)
    if draw(st.booleans()):
        obj["progress_seconds"] = draw(PROGRESS)
    if draw(st.integers(0, 5)) == 0:
        obj["extra"] = {"nested": 1}
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    cut = draw(st.integers(0, 24))
    if cut == 24:
        text = text[: max(1, len(text) // 2)]
    elif cut == 23:
        text = "  " + text + "\n"
    return text


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(message(), min_size=1, max_size=30))
def test_decoding_matches_sql_on_generated_messages(spark, texts):
    arrived = dt.datetime(2024, 4, 3, tzinfo=dt.timezone.utc)
    rows = [(0, i, None, t, arrived) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset bigint, msg_key binary, msg_value string, "
                                     "arrived_at timestamp")
    got = sorted(tuple(normalize(v) for v in r)
                 for r in M.stored_events(M.normalize_wire_time(M.classify_json_messages(df))).collect())
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("json_messages", pd.DataFrame({"topic_partition": [0] * len(texts),
                                                "msg_offset": list(range(len(texts))), "msg_value": texts}))
    want = sorted(tuple(normalize(v) for v in r) for r in con.execute(JSON_STORED_EVENTS_SQL).fetchall())
    assert got == want
