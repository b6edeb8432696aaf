"""The daily report on a 21-event fixture whose answers were worked out by hand.

The rows pin down the metric rules: repeats count, a null-progress finish
counts for conversion but not watch time, fractions are dropped, offsets move
an event to another day, a cross-midnight finish pushes conversion above 1,
retention needs a start on exactly day +1 or +7, and an empty requested day
still gets a report row.
"""

import datetime as dt

from pyspark.sql import functions as F

from reelflow.functions.timeexpr import parse_wire_time
from reelflow.operators import report

FIXTURE = """\
e01,u1,m1,VIEW_STARTED,2024-03-01T10:00:00+00:00,TV,s1,0
e02,u1,m1,VIEW_PAUSED,2024-03-01T10:02:00.250000+00:00,TV,s1,120
e03,u1,m1,VIEW_RESUMED,2024-03-01T10:02:00.750000+00:00,MOBILE,s1,120
e04,u1,m1,VIEW_FINISHED,2024-03-01T11:00:00+00:00,TV,s1,3600
e05,u2,m2,VIEW_STARTED,2024-03-01T12:00:00+00:00,DESKTOP,s2,0
e05,u2,m2,VIEW_STARTED,2024-03-01T12:00:00+00:00,DESKTOP,s2,0
e06,u2,m2,VIEW_FINISHED,2024-03-01T13:00:00+00:00,DESKTOP,s2,
e07,u3,m1,VIEW_STARTED,2024-03-01T23:59:59.999999+00:00,TABLET,s3,0
e08,u4,m3,SEARCHED,2024-03-02T01:30:00+03:00,MOBILE,s4,
e09,u1,m3,VIEW_STARTED,2024-03-01T20:00:00+00:00,TV,s5,0
e10,u1,m3,VIEW_FINISHED,2024-03-01T20:20:00+00:00,TV,s5,1201
e11,u3,m1,VIEW_FINISHED,2024-03-02T00:30:00+00:00,TABLET,s3,1800
e12,u1,m2,VIEW_STARTED,2024-03-02T09:00:00+00:00,TV,s6,0
e13,u1,m2,VIEW_FINISHED,2024-03-02T09:10:00+00:00,TV,s6,600
e14,u2,m2,LIKED,2024-03-02T10:00:00+00:00,DESKTOP,s2,0
e15,u1,m1,VIEW_FINISHED,2024-03-03T08:00:00+00:00,TV,s7,0
e16,u2,m1,VIEW_STARTED,2024-03-08T08:00:00+00:00,DESKTOP,s8,0
e17,u3,m1,VIEW_STARTED,2024-03-08T09:00:00+00:00,TABLET,s9,0
e18,u4,m2,VIEW_STARTED,2024-03-08T10:00:00+00:00,MOBILE,s10,0
e19,u2,m2,VIEW_FINISHED,2024-03-02T11:00:00+00:00,DESKTOP,s11,0
e20,u1,m1,VIEW_STARTED,2024-03-09T08:00:00+00:00,TV,s12,0
"""

D = dt.date
EXPECTED = {
    D(2024, 3, 1): (11, 4.0, 2400.5, 0.6, 1 / 3, 2 / 3, "m1:2,m2:2,m3:1"),
    D(2024, 3, 2): (5, 3.0, 800.0, 3.0, 0.0, 1.0, "m2:1"),
    D(2024, 3, 3): (1, 1.0, 0.0, 0.0, 0.0, 0.0, ""),
    D(2024, 3, 4): (0, 0.0, 0.0, 0.0, 0.0, 0.0, ""),
    D(2024, 3, 8): (3, 3.0, 0.0, 0.0, 0.0, 0.0, "m1:2,m2:1"),
    D(2024, 3, 9): (1, 1.0, 0.0, 0.0, 0.0, 0.0, "m1:1"),
}


def fixture_events(spark, rows=None):
    rows = [line.split(",") for line in (rows or FIXTURE.splitlines())]
    wire = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], int(r[7]) if r[7] else None) for r in rows],
        "event_id string, user_id string, movie_id string, event_type string, ts string, device_type string,"
        " session_id string, progress_seconds int")
    return wire.withColumn("timestamp", parse_wire_time(F.col("ts"))).drop("ts")


def run_report(spark, events):
    days = sorted(EXPECTED)
    rep = report.report_text(report.daily_report(events, report.days_frame(spark, days)))
    return {r["date"]: tuple(r[c] for c in rep.columns[1:]) for r in rep.collect()}


def assert_report(got):
    assert set(got) == set(EXPECTED)
    for day, want in EXPECTED.items():
        have = got[day]
        assert have[0] == want[0] and have[6] == want[6], day
        for a, b in zip(have[1:6], want[1:6]):
            assert abs(a - b) < 1e-12, (day, have, want)


def test_hand_worked_report(spark):
    assert_report(run_report(spark, fixture_events(spark)))


def test_any_order_and_split_gives_same_report(spark):
    lines = FIXTURE.splitlines()
    shuffled = list(reversed(lines))
    events = fixture_events(spark, shuffled).repartition(5)
    assert_report(run_report(spark, events))


def test_metric_rows_of_an_empty_day(spark):
    rep = report.daily_report(fixture_events(spark), report.days_frame(spark, [D(2024, 3, 4)]))
    rows = {r["metric_name"]: r["value"] for r in report.metric_rows(rep).collect()}
    assert rows == {"dau": "0.0", "avg_watch_time_seconds": "0.0", "top_movies": "[]",
                    "view_conversion": "0.0", "retention": '{"d1":0.0,"d7":0.0}'}


def test_report_scan_of_requested_days_reads_day_plus_one_and_seven(spark):
    events = fixture_events(spark)
    scoped = report.events_for_report(events, [D(2024, 3, 1)])
    got = run_report(spark, scoped)
    assert got[D(2024, 3, 1)][4:6] == EXPECTED[D(2024, 3, 1)][4:6]


def test_late_first_event_in_the_last_micro_batch(spark):
    from reelflow import schemas as S
    from reelflow.session import new_run_dir
    from reelflow.sources.states import StateStore
    from reelflow.streaming import rollups as SR
    from reelflow.streaming.sources import table_stream

    lines = FIXTURE.splitlines()
    early, late = lines[1:], lines[:1]  # e01 arrives last
    folder = new_run_dir(spark, "t-fixture-late")
    fixture_events(spark, early).select(*S.EVENT_COLUMNS).coalesce(1).write.parquet(f"{folder}/a")
    fixture_events(spark, late).select(*S.EVENT_COLUMNS).coalesce(1).write.parquet(f"{folder}/b")
    out = new_run_dir(spark, "t-fixture-late-out")
    store = StateStore(f"{out}/states")
    stream = table_stream(spark, f"{folder}/*", S.STORED_EVENT, max_files_per_trigger=1)
    SR.start_rollups(stream, store, f"{out}/ck").awaitTermination()
    assert store.read(spark, "type_count_states").select("batch_id").distinct().count() == 2
    rep = report.report_text(store.report(spark, sorted(EXPECTED)))
    assert_report({r["date"]: tuple(r[c] for c in rep.columns[1:]) for r in rep.collect()})
