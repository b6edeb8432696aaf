"""Distinct users of any range of days from a tree of merged sketches.

The tree holds a sketch of users for every day, every two days, every four days
and so on, each span starting at a multiple of its length.  A range of n days is
covered by at most about 2 log2(n) spans, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .daily import user_sketch_key, with_day
from .periods import PERIOD

#: log2 of the sketch size: exact up to 16,384 users, then a relative standard error of 0.8%.
SPAN_LG_K = 14
#: The longest span has 2**14 days; spans of level n have 2**n days.
LEVELS = 15


def _day_number(date: Column | str) -> Column:
    return F.date_diff(date, F.lit("1970-01-01").cast("date"))


def span_states(events: DataFrame, lg_k: int = SPAN_LG_K) -> DataFrame:
    """(level, span, user_sketch) of every span that holds a day of ``events``; rows without a day are left out."""
    daily = with_day(events).where("date IS NOT NULL").groupBy("date").agg(
        F.theta_sketch_agg(user_sketch_key(F.col("user_id")), lg_k).alias("user_sketch"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    placed = daily.select(levels, _day_number("date").alias("day"), "user_sketch")
    return placed.groupBy("level", F.expr("shiftright(day, level)").alias("span")).agg(
        F.theta_union_agg("user_sketch", lg_k).alias("user_sketch"))


def covering_spans(periods: DataFrame) -> DataFrame:
    """(first_date, last_date, level, span): the fewest spans that together hold exactly the days of each period.

    Seen at one level, a period starts at the first whole span and ends before the
    last broken one.  An odd span at either end has its other half outside, so it
    is taken here; all others are taken as parts of longer spans.
    """
    ends = periods.select(*PERIOD).distinct().select(
        *PERIOD, F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"),
        _day_number("first_date").alias("_first"), (_day_number("last_date") + 1).alias("_end"))
    ends = ends.select(*PERIOD, "level", F.expr("-shiftright(-_first, level)").alias("low"),
                       F.expr("shiftright(_end, level)").alias("high")).where("low < high")
    taken = F.array(F.when(F.col("low") % 2 != 0, F.col("low")), F.when(F.col("high") % 2 != 0, F.col("high") - 1))
    return ends.select(*PERIOD, "level", F.explode(F.array_compact(taken)).alias("span"))


def users_of_periods(periods: DataFrame, spans: DataFrame, lg_k: int = SPAN_LG_K) -> DataFrame:
    """(first_date, last_date, active_users): distinct users of each period, 0 without events.

    ``spans`` may hold several rows of one span, such as those of several batches.
    """
    found = covering_spans(periods).join(spans, ["level", "span"]).groupBy(*PERIOD).agg(
        F.theta_sketch_estimate(F.theta_union_agg("user_sketch", lg_k)).alias("active_users"))
    return periods.select(*PERIOD).distinct().join(found, PERIOD, "left").select(
        *PERIOD, F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"))
