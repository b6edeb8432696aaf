"""Cohorts of starters and their retention.

A day's cohort is everyone with a VIEW_STARTED row that day (not only new
users).  A member is retained at offset n when they are also in the cohort of
day + n.  Retention for all days and offsets works on one row per (day, user)
(``per_user_day``): a window per user, ordered by day number, gathers the start
days ahead into a bit mask.  A user has at most one row per day, so
each window group is bounded by the calendar however active the user is, no
pairs of days are formed, and the raw events are aggregated only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import ratio
from .daily import SKETCH_LG_K, is_start, per_user_day, user_sketch_key, with_day


def cohort_members(events: DataFrame) -> DataFrame:
    """Distinct (date, user_id) with at least one start that day."""
    return with_day(events).where(is_start()).select("date", "user_id").distinct()


def cohort_size(events: DataFrame) -> DataFrame:
    return (with_day(events).where(is_start()).groupBy("date")
            .agg(F.count_distinct("user_id").alias("cohort_size")))


def cohort_size_approx(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct starters per day from a Theta sketch.

    At lg_k 18 the sketch is exact up to 262,144 starters and has about 0.2%
    relative standard error beyond.
    """
    return (with_day(events).where(is_start()).groupBy("date")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(user_sketch_key(F.col("user_id")), lg_k))
                 .cast("double").alias("cohort_size")))


def retention_from_flags(flagged: DataFrame, offsets: list[int]) -> DataFrame:
    """(date, offset_days, cohort_size, retained, rate) for every non-empty cohort day and offset,
    from per-(day, user) rows carrying ``starts`` and ``back_<n>`` flags."""
    cohort = flagged.where(F.col("starts") > 0)
    counts = cohort.groupBy("date").agg(F.count(F.lit(1)).alias("cohort_size"),
                                        *[F.sum(f"back_{n}").alias(f"retained_{n}") for n in offsets])
    pairs = F.array(*[F.struct(F.lit(int(n)).alias("offset_days"), F.col(f"retained_{n}").alias("retained"))
                      for n in offsets])
    out = counts.select("date", "cohort_size", F.inline(pairs))
    return out.select("date", F.col("offset_days").cast("int").alias("offset_days"),
                      F.col("cohort_size").cast("long").alias("cohort_size"),
                      F.col("retained").cast("long").alias("retained"),
                      ratio(F.col("retained"), F.col("cohort_size")).alias("rate"))


def retention_table(events: DataFrame, offsets: list[int]) -> DataFrame:
    return retention_from_flags(with_return_flags(per_user_day(events), offsets), offsets)


def retained_users(events: DataFrame, offsets: tuple[int, ...] = (1, 7)) -> DataFrame:
    return retention_table(events, list(offsets)).select("date", "offset_days", "retained")


def retention_curve(events: DataFrame, max_offset: int = 28) -> DataFrame:
    return retention_table(events, list(range(1, max_offset + 1)))


def with_return_flags(per_user: DataFrame, offsets=(1, 7)) -> DataFrame:
    """Add ``back_<n>`` to per-(day, user) rows: 1 when the user also started a view exactly n days later.

    A window per user ordered by day number sets one bit for each start day
    ahead, at the day number modulo 64.  One frame serves up to 64 neighbouring
    offsets, in which no two days share a bit.  A user has at most one row per
    day here, so a window group is bounded by the calendar however many events
    the user has, and no pairs of days are formed.
    """
    day = F.unix_date("date")
    w = Window.partitionBy("user_id").orderBy(day)
    start_bit = F.when(F.col("starts") > 0, F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(64))))
    blocks: dict[int, list[int]] = {}
    for n in offsets:
        blocks.setdefault(n // 64, []).append(n)
    masks = {f"_starts_{b}": F.coalesce(F.bit_or(start_bit).over(w.rangeBetween(min(ns), max(ns))), F.lit(0).cast("long"))
             for b, ns in blocks.items()}
    flags = {f"back_{n}": F.getbit(F.col(f"_starts_{n // 64}"), F.pmod(day + F.lit(n), F.lit(64))).cast("int") for n in offsets}
    return per_user.withColumns(masks).withColumns(flags).drop(*masks)


def starter_rows(starters: DataFrame) -> DataFrame:
    """Distinct (date, user_id) starters as per-(day, user) rows with ``starts`` = 1."""
    return starters.select("date", "user_id").distinct().withColumn("starts", F.lit(1))


def retention(events: DataFrame) -> DataFrame:
    """d1 and d7 for every day with any event; 0.0 when the cohort is empty.

    Days, cohort sizes and return flags all come from one per-(day, user)
    aggregate of the events, read once.
    """
    flagged = with_return_flags(per_user_day(events))
    cohort = F.col("starts") > 0
    counts = flagged.groupBy("date").agg(
        F.count_if(cohort).alias("cohort_size"),
        F.count_if(cohort & (F.col("back_1") == 1)).alias("retained_d1"),
        F.count_if(cohort & (F.col("back_7") == 1)).alias("retained_d7"))
    return counts.select("date", ratio(F.col("retained_d1"), F.col("cohort_size")).alias("d1"),
                         ratio(F.col("retained_d7"), F.col("cohort_size")).alias("d7"))


def starter_sketches(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One Theta sketch of the starters of every day with any event.

    Sketches of several batches may be stored side by side; copies of an event do not matter.
    """
    starter = F.when(is_start(), user_sketch_key(F.col("user_id")))
    return with_day(events).groupBy("date").agg(F.theta_sketch_agg(starter, lg_k).alias("starters"))


def retention_from_sketches(sketches: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """d1 and d7 of every day, estimated from ``starter_sketches`` of any batches, without a row per user.

    Exact while both days have at most 2^lg_k starters.  Beyond that a share s has
    a standard error of about sqrt(s (1 - s) / 2^lg_k), more where the later day is
    the larger one; so a very small share is known less well in proportion.
    """
    days = sketches.groupBy("date").agg(F.theta_union_agg("starters", lg_k).alias("starters"))
    # Each day's sketch goes to the days whose return it shows, so one grouping brings all of them together.
    sent = days.select("starters", "date", F.explode(F.array(*map(F.lit, (0, 1, 7)))).alias("ahead")).select(
        F.date_sub("date", F.col("ahead")).alias("date"), "ahead", "starters")
    met = sent.groupBy("date").agg(*(F.max(F.when(F.col("ahead") == n, F.col("starters"))).alias(f"on_{n}") for n in (0, 1, 7)))

    def share(n: int):
        both = F.theta_sketch_estimate(F.theta_intersection("on_0", f"on_{n}"))
        return F.coalesce(ratio(both, F.theta_sketch_estimate("on_0")), F.lit(0.0)).alias(f"d{n}")

    return met.where("on_0 IS NOT NULL").select("date", share(1), share(7))
