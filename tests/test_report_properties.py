"""Generated event sets: the Spark report equals the DuckDB statement of the same figures."""

import datetime as dt

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelflow.plans.metrics import DAILY_REPORT_SQL
from reelflow import schemas as S
from reelflow.operators import report

from .helpers import normalize

# Made-up values, including the odd spellings the event table can hold.
USERS = ["u1", "u2", "u3", "", "u1 ", "U1", "üser"]
MOVIES = ["m1", "m2", "m3", "m10"]
TYPES = S.EVENT_TYPES + ["view_started", "VIEW_FINISHED "]
START = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)

events_strategy = st.lists(
    st.tuples(st.sampled_from(USERS), st.sampled_from(MOVIES), st.sampled_from(TYPES),
              st.integers(0, 12 * 24 * 3600 - 1), st.one_of(st.none(), st.integers(-50, 8000)),
              st.integers(1, 2)),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events_strategy)
def test_report_matches_sql_on_generated_events(spark, rows):
    records = []
    for i, (user, movie, etype, secs, progress, copies) in enumerate(rows):
        ts = START + dt.timedelta(seconds=secs)
        for _ in range(copies):
            records.append((f"e{i}", user, movie, etype, ts, "TV", "s", progress))
    events = spark.createDataFrame(records, S.STORED_EVENT)
    got = sorted(tuple(normalize(v) for v in r) for r in report.report_text(report.daily_report(events)).collect())
    pdf = pd.DataFrame(records, columns=S.EVENT_COLUMNS)
    pdf["progress_seconds"] = pdf["progress_seconds"].astype("Int32")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("view_events_raw", pdf)
    con.execute('CREATE VIEW view_events AS SELECT * REPLACE (CAST("timestamp" AS TIMESTAMPTZ) AS "timestamp") '
                "FROM view_events_raw")
    want = sorted(tuple(normalize(v) for v in r) for r in con.execute(DAILY_REPORT_SQL).fetchall())
    assert got == want
