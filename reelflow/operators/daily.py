"""Daily figures computed from raw events, for every day in one plan.

Every function takes the stored-event DataFrame (columns as in
``schemas.STORED_EVENT``) and returns one row per UTC day (or day and key).
Types and ids compare exactly: a lower-case or padded event type is its own
type and never counts as a start or finish.  Repeated rows count every time,
except in distinct-user figures.

Scale notes: each figure is one hash aggregation with map-side partial
aggregation, so a hot user or hot movie is folded inside each task before the
shuffle.  Distinct users are counted exactly by a two-level aggregation
((day, user) first, then day), which Spark plans the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeexpr import utc_day
from ..functions.values import ratio
from ..schemas import FINISHED, STARTED


def with_day(events: DataFrame) -> DataFrame:
    """Add ``date``, the UTC day of ``timestamp``, unless the table already carries it."""
    if "date" in events.columns:
        return events
    return events.withColumn("date", utc_day(F.col("timestamp")))


def is_start() -> Column:
    return F.col("event_type") == F.lit(STARTED)


def is_finish() -> Column:
    return F.col("event_type") == F.lit(FINISHED)


def finish_progress() -> Column:
    """progress_seconds of a finish, null otherwise (nulls are skipped by sum and count)."""
    return F.when(is_finish(), F.col("progress_seconds"))


def processed_count(events: DataFrame) -> DataFrame:
    """Rows per day, repeats and unknown types included."""
    return with_day(events).groupBy("date").agg(F.count(F.lit(1)).alias("processed"))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Exact distinct user_id per day over all event types, as a double."""
    return (with_day(events).groupBy("date")
            .agg(F.count_distinct("user_id").cast("double").alias("dau")))


def user_sketch_key(user: Column) -> Column:
    """Sketch input for a user id.  Theta sketches skip the empty string, which is a
    legal user id, so every id gets a one-character prefix."""
    return F.concat(F.lit("u"), user)


# log2 of the Theta sketch size.  With 2^18 entries a sketch is exact up to
# 262,144 distinct users and has about 0.2% relative standard error beyond, so an error
# of 1% is five standard errors away even on the worst of many days.
SKETCH_LG_K = 18


def daily_active_users_approx(events: DataFrame) -> DataFrame:
    """Daily active users estimated from one mergeable Theta sketch per day."""
    return (with_day(events).groupBy("date")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(user_sketch_key(F.col("user_id")), SKETCH_LG_K))
                 .cast("double").alias("dau")))


def avg_watch_time(events: DataFrame) -> DataFrame:
    """Mean progress of finishes with non-null progress, per day with any event; 0.0 without finishes."""
    return (with_day(events).groupBy("date")
            .agg(ratio(F.sum(finish_progress()), F.count(finish_progress())).alias("avg_watch_time_seconds")))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows per day and event_type string as stored."""
    return with_day(events).groupBy("date", "event_type").agg(F.count(F.lit(1)).alias("event_count"))


def view_conversion(events: DataFrame) -> DataFrame:
    """Finish rows over start rows per day with any event; 0.0 without starts."""
    return (with_day(events).groupBy("date")
            .agg(ratio(F.count_if(is_finish()), F.count_if(is_start())).alias("view_conversion")))


def movie_views(events: DataFrame) -> DataFrame:
    """Start rows per day and movie."""
    return (with_day(events).where(is_start())
            .groupBy("date", "movie_id").agg(F.count(F.lit(1)).alias("views")))


def rank_top(views: DataFrame, k: int = 10, views_col: str = "views") -> DataFrame:
    """Keep the k most viewed movies of each day, ties by movie_id ascending.

    ``row_number`` over a per-day window with a rank filter is planned as a
    WindowGroupLimit, so each task keeps only its k best rows per day before the
    shuffle; the per-day sort then sees at most k rows per task.
    """
    order = Window.partitionBy("date").orderBy(F.col(views_col).desc(), F.col("movie_id").asc())
    return (views.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int").alias("rank"), "movie_id", F.col(views_col).alias("views")))


def top_movies(events: DataFrame, k: int = 10) -> DataFrame:
    return rank_top(movie_views(events), k)


def top_lists(ranked: DataFrame) -> DataFrame:
    """One row per day with the ranked top list as array<struct<movie_id, views>>.

    The list per day holds at most k entries, so collecting it is bounded.
    """
    return (ranked.groupBy("date")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "movie_id", "views"))).alias("ranked"))
            .select("date", F.transform("ranked", lambda x: F.struct(x["movie_id"].alias("movie_id"),
                                                                     x["views"].alias("views"))).alias("top")))


def per_user_day(events: DataFrame) -> DataFrame:
    """One row per (date, user_id) with the user's row, start and finish counts and finish progress.

    This is the report's only wide aggregation over raw events: distinct
    users, processed counts, watch time, conversion and the cohorts of
    starters all derive from it.
    """
    return (with_day(events).groupBy("date", "user_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(is_start()).alias("starts"),
                 F.count_if(is_finish()).alias("finishes"),
                 F.sum(finish_progress()).alias("psum"),
                 F.count(finish_progress()).alias("pcount")))


def daily_totals(per_user: DataFrame) -> DataFrame:
    """processed, dau, cohort size, watch-time sum/count and start/finish counts per day.

    When the rows carry ``back_1`` / ``back_7`` flags, the retained cohort
    members are counted in the same aggregation.
    """
    aggs = [F.sum("n").alias("processed"),
            F.count(F.lit(1)).cast("double").alias("dau"),
            F.count_if(F.col("starts") > 0).alias("cohort_size"),
            F.sum("starts").alias("starts"),
            F.sum("finishes").alias("finishes"),
            F.sum("psum").alias("progress_sum"),
            F.sum("pcount").alias("progress_count")]
    for n in (1, 7):
        if f"back_{n}" in per_user.columns:
            aggs.append(F.count_if((F.col("starts") > 0) & (F.col(f"back_{n}") == 1)).alias(f"retained_d{n}"))
    return per_user.groupBy("date").agg(*aggs)
