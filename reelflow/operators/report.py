"""The daily report and its five stored metrics.

One plan computes every requested day: a single two-level aggregation gives
processed, active users, watch time and conversion; the cohort relation gives
retention; a per-day group limit gives the top titles.  Each side is one row
per day, so the final joins are small.  Requested days without events still
get a row of zeros, as the stored metrics must exist for every refreshed day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeexpr import within_days
from ..functions.values import json_number, ratio, retention_json, top_list_json, top_list_text
from .cohorts import with_return_flags
from .daily import daily_totals, is_start, movie_views, per_user_day, rank_top, top_lists, with_day

RETENTION_OFFSETS = (1, 7)


def days_frame(spark: SparkSession, days: Iterable[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in sorted(set(days))],
                                 T.StructType([T.StructField("date", T.DateType())]))


def events_for_report(events: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Restrict raw events to what a report of ``days`` reads: the days themselves
    and the days 1 and 7 later (for retention).  Each contiguous run of days
    becomes a timestamp range, which Parquet receives as a pushed filter."""
    needed = sorted({d + dt.timedelta(days=n) for d in days for n in (0,) + RETENTION_OFFSETS})
    if not needed:
        return events.where(F.lit(False))
    runs, start, prev = [], needed[0], needed[0]
    for d in needed[1:]:
        if (d - prev).days > 1:
            runs.append((start, prev))
            start = d
        prev = d
    runs.append((start, prev))
    cond = None
    for first, last in runs:
        part = within_days(F.col("timestamp"), first, last)
        cond = part if cond is None else (cond | part)
    if "date" in events.columns:
        # A day-partitioned table: the same restriction on the partition column prunes directories.
        cond = cond & F.col("date").isin(*needed)
    return events.where(cond)


def daily_report(events: DataFrame, report_days: DataFrame | None = None, k: int = 10) -> DataFrame:
    """All daily figures, one row per report day (default: every day with events)."""
    events = with_day(events)
    # One aggregate per (day, user) feeds every figure but the top list, retention included:
    # raw events are scanned once for them.
    totals = daily_totals(with_return_flags(per_user_day(events)))
    top = top_lists(rank_top(movie_views(events), k))
    out = totals if report_days is None else report_days.join(totals, "date", "left")
    out = out.join(top, "date", "left")
    return out.select(
        "date",
        F.coalesce("processed", F.lit(0)).cast("long").alias("processed"),
        F.coalesce("dau", F.lit(0.0)).alias("dau"),
        ratio(F.col("progress_sum"), F.col("progress_count")).alias("avg_watch_time_seconds"),
        ratio(F.col("finishes"), F.col("starts")).alias("view_conversion"),
        ratio(F.col("retained_d1"), F.col("cohort_size")).alias("retention_d1"),
        ratio(F.col("retained_d7"), F.col("cohort_size")).alias("retention_d7"),
        F.coalesce("top", F.array().cast("array<struct<movie_id:string,views:bigint>>")).alias("top"),
    )


def next_day_report(events: DataFrame, report_days: DataFrame) -> DataFrame:
    """The report of each day as a run at the end of the following day finds it.

    ``events`` carries ``known_on``, the UTC day on which each one arrived; what
    arrives after a day's run is missing from that day's figures.  All runs are
    one plan, in which a start counts once for each report that looks at it.
    """
    in_time = F.col("known_on") <= F.date_add("date", 1)
    starts = events.where(is_start()).groupBy("date", "user_id").agg(F.min("known_on").alias("known_on"))
    seen = starts.select("date", "user_id", "known_on", F.explode(F.array(*map(F.lit, (0,) + RETENTION_OFFSETS))).alias("ahead"))
    seen = seen.withColumn("date", F.date_sub("date", F.col("ahead"))).where(in_time)
    per_user = seen.groupBy("date", "user_id").agg(F.collect_set("ahead").alias("ahead")).where(F.array_contains("ahead", 0))
    kept = per_user.groupBy("date").agg(
        F.count("*").alias("cohort_size"),
        *(F.count_if(F.array_contains("ahead", n)).alias(f"retained_d{n}") for n in RETENTION_OFFSETS))
    report = daily_report(events.where(in_time), report_days).drop(*(f"retention_d{n}" for n in RETENTION_OFFSETS))
    return report.join(kept, "date", "left").select(*report.columns, *(
        ratio(F.col(f"retained_d{n}"), F.col("cohort_size")).alias(f"retention_d{n}") for n in RETENTION_OFFSETS))


def report_text(report: DataFrame) -> DataFrame:
    """The report with the top list rendered as 'movie_id:views,...'."""
    return report.select("date", "processed", "dau", "avg_watch_time_seconds", "view_conversion",
                         "retention_d1", "retention_d7", top_list_text(F.col("top")).alias("top_movies"))


def metric_rows(report: DataFrame) -> DataFrame:
    """Five long-form rows per report day: (metric_date, metric_name, JSON value)."""
    wide = report.select(
        F.col("date").alias("metric_date"),
        json_number(F.col("dau")).alias("dau"),
        json_number(F.col("avg_watch_time_seconds")).alias("avg_watch_time_seconds"),
        top_list_json(F.col("top")).alias("top_movies"),
        json_number(F.col("view_conversion")).alias("view_conversion"),
        retention_json(F.col("retention_d1"), F.col("retention_d7")).alias("retention"))
    return wide.select("metric_date", F.expr(
        "stack(5, 'dau', dau, 'avg_watch_time_seconds', avg_watch_time_seconds, 'top_movies', top_movies,"
        " 'view_conversion', view_conversion, 'retention', retention) AS (metric_name, value)"))


TOP_LIST_TYPE = "array<struct<movie_id:string,views:bigint>>"


def metrics_wide(metrics: DataFrame) -> DataFrame:
    """The long metrics table as one typed row per metric_date, the form a dashboard reads.

    A metric missing for a day gives nulls in its columns (not zeros);
    last_computed_at is the latest computed_at of the day's rows.
    """
    v = F.try_parse_json(F.col("value"))

    def pick(name: str, expr):
        return F.max(F.when(F.col("metric_name") == F.lit(name), expr))

    top = F.from_json(F.col("value"), TOP_LIST_TYPE)
    return metrics.groupBy("metric_date").agg(
        pick("dau", F.try_variant_get(v, "$", "double")).alias("dau"),
        pick("avg_watch_time_seconds", F.try_variant_get(v, "$", "double")).alias("avg_watch_time_seconds"),
        pick("view_conversion", F.try_variant_get(v, "$", "double")).alias("view_conversion"),
        pick("retention", F.try_variant_get(v, "$.d1", "double")).alias("retention_d1"),
        pick("retention", F.try_variant_get(v, "$.d7", "double")).alias("retention_d7"),
        pick("top_movies", top_list_text(top)).alias("top_movies"),
        F.max("computed_at").alias("last_computed_at"))
