"""Days are UTC days whatever the session time zone."""

from pyspark.sql import functions as F

from reelflow.plans import messages, metrics, tables


def _rows(df):
    sel = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(map(tuple, df.select(*sel).collect()), key=repr)


def test_results_do_not_depend_on_the_session_zone(spark, sf_small):
    jobs = [metrics.daily_report, messages.normalize_wire_events, tables.metrics_table_report,
            messages.enrich_requests]
    utc = [_rows(job(spark, sf_small)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [_rows(job(spark, sf_small)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
