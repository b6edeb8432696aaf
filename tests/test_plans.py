"""Physical plans: filters reach the scan, metric plans stay in the JVM, top-k is a group limit."""

import datetime as dt

from reelflow.operators import daily, report
from reelflow.plans import metrics
from reelflow.sources.tables import read_source


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_of_some_days_pushes_time_range_to_parquet(spark, sf_small):
    df = metrics.daily_report(spark, sf_small, days=[dt.date(2024, 4, 3)])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp,2024-04-03" in text and "PushedFilters: [Or(And(" in text


def test_metric_plans_have_no_python(spark, sf_small):
    events = read_source(spark, sf_small, "view_events")
    for df in (report.daily_report(events), daily.daily_active_users(events), daily.top_movies(events)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_top_movies_uses_a_group_limit(spark, sf_small):
    df = daily.top_movies(read_source(spark, sf_small, "view_events"))
    df._jdf.queryExecution().optimizedPlan()
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_projection_is_pruned(spark, sf_small):
    df = daily.processed_count(read_source(spark, sf_small, "view_events"))
    text = plan(df)
    assert "ReadSchema: struct<timestamp:timestamp>" in text


def test_report_scans_raw_events_twice(spark, sf_small):
    """Totals and retention share one per-(day, user) aggregate; only the top list scans again."""
    df = report.daily_report(read_source(spark, sf_small, "view_events"))
    text = plan(df)
    assert text.count("FileScan parquet") == 2
