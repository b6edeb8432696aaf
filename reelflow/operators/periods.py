"""Figures of whole periods (weeks, months, any range of days) from daily states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import ratio
from .rollups import compact_movie_views, compact_type_counts, compact_watch_time, state_report

PERIOD = ["first_date", "last_date"]


def trailing_periods(dates: DataFrame, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For every date, the periods of these lengths that end on it."""
    return dates.select(F.explode(F.array(*(F.date_sub("date", n - 1) for n in lengths))).alias("first_date"),
                        F.col("date").alias("last_date")).distinct()


def days_of(periods: DataFrame, times: int = 1) -> DataFrame:
    """One row per period and day, up to ``times`` its length; ``later`` marks days after the period."""
    length = F.date_diff("last_date", "first_date") + 1
    days = F.sequence("first_date", F.date_add("last_date", length * (times - 1)))
    return periods.select(*PERIOD, F.explode(days).alias("date")).withColumn("later", F.col("date") > F.col("last_date"))


def period_figures(periods: DataFrame, watch: DataFrame, movies: DataFrame, types: DataFrame, k: int = 10) -> DataFrame:
    """Per period with events: processed, average watch time, conversion and top movies.

    Batches are folded per day first, so a day's states are copied once per period that holds it.
    """
    days = days_of(periods).select(F.struct(*PERIOD).alias("period"), "date")

    def of_period(states: DataFrame) -> DataFrame:
        return states.join(days, "date").drop("date").withColumnRenamed("period", "date")

    found = state_report(of_period(compact_watch_time(watch)), of_period(compact_movie_views(movies)),
                         of_period(compact_type_counts(types)), k)
    return found.select("date.*", *found.columns[1:])


def period_users(periods: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Per period: exact active users, and the share of its starters who start again in the period right after.

    Starters of both periods are counted as those of the first plus those of the second less those of either.
    """
    rows = bitmaps.join(days_of(periods, times=2), "date")
    now, after = (F.bitmap_or_agg(F.when(F.col("later") == late, F.col("users"))) for late in (False, True))
    buckets = rows.groupBy(*PERIOD, "starters", "bucket").agg(
        F.bitmap_count(now).alias("now"), F.bitmap_count(after).alias("after"),
        F.bitmap_count(F.bitmap_or_agg("users")).alias("either"))
    started = F.when(F.col("starters"), F.col("now"))
    again = F.when(F.col("starters"), F.col("now") + F.col("after") - F.col("either"))
    return buckets.groupBy(*PERIOD).agg(
        F.sum(F.when(~F.col("starters"), F.col("now"))).cast("long").alias("active_users"),
        ratio(F.sum(again), F.sum(started)).alias("retention"))


def period_report(periods: DataFrame, watch: DataFrame, movies: DataFrame, types: DataFrame, bitmaps: DataFrame,
                  k: int = 10) -> DataFrame:
    """One row per period (first_date, last_date, both included); zeros and an empty list without events."""
    periods = periods.select(*PERIOD).distinct()
    out = (periods.join(period_figures(periods, watch, movies, types, k), PERIOD, "left")
           .join(period_users(periods, bitmaps), PERIOD, "left"))
    zero = F.lit(0).cast("long")
    return out.select(*PERIOD, F.coalesce("processed", zero).alias("processed"), F.coalesce("active_users", zero).alias("active_users"),
                      *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("avg_watch_time_seconds", "view_conversion", "retention")),
                      F.coalesce("top_movies", F.lit("")).alias("top_movies"))
