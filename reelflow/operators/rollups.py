"""Mergeable daily rollup states and the metrics merged from them.

A *state* is a partial aggregate of one batch of events: additive counts and
sums, or a Theta sketch of user ids.  States of any split of the events add
(or union) to the state of the whole, so they can be written per micro-batch
and merged when read.  No state relies on a watermark: a late event simply
adds to its own day in whichever batch it arrives.

State builders take stored events; mergers take state rows of many batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import ratio, top_list_text
from ..schemas import EVENT_TYPES, FINISHED, STARTED
from ..session import enable_checkpoints
from .cohorts import starter_rows, with_return_flags
from .daily import SKETCH_LG_K, finish_progress, is_start, per_user_day, rank_top, top_lists, user_sketch_key, with_day


# ---- states from events -------------------------------------------------------------------------

def movie_view_state(events: DataFrame) -> DataFrame:
    """(date, movie_id, views_count): start rows per day and movie."""
    return (with_day(events).where(is_start())
            .groupBy("date", "movie_id").agg(F.count(F.lit(1)).alias("views_count")))


def type_count_state(events: DataFrame) -> DataFrame:
    """(date, event_type, event_count): rows per day and type string as stored."""
    return with_day(events).groupBy("date", "event_type").agg(F.count(F.lit(1)).alias("event_count"))


def watch_time_state(events: DataFrame) -> DataFrame:
    """(date, progress_sum, progress_count) over finishes with progress; days without such rows have none."""
    return (with_day(events).where((F.col("event_type") == F.lit(FINISHED)) & F.col("progress_seconds").isNotNull())
            .groupBy("date")
            .agg(F.sum(F.col("progress_seconds").cast("long")).alias("progress_sum"),
                 F.count(F.lit(1)).alias("progress_count")))


def user_sketch_state(events: DataFrame) -> DataFrame:
    """(date, user_sketch): a Theta sketch of the day's user ids (all event types)."""
    return (with_day(events).groupBy("date")
            .agg(F.theta_sketch_agg(user_sketch_key(F.col("user_id")), SKETCH_LG_K).alias("user_sketch")))


def user_set_state(events: DataFrame) -> DataFrame:
    """(date, user_id): the distinct users of each day, the exact counterpart of the sketch."""
    return with_day(events).select("date", "user_id").distinct()


def starter_set_state(events: DataFrame) -> DataFrame:
    """(date, user_id): the distinct users who started a view that day (the day's cohort)."""
    return with_day(events).where(is_start()).select("date", "user_id").distinct()


def all_states(events: DataFrame) -> dict[str, DataFrame]:
    """The states of one batch, keyed by table name: the four rollups and the two exact user sets.

    The sets let every metric, retention included, be recomputed without
    reading raw events again.  Two aggregates, one per user and day and one per
    type and day, are checkpointed and shared, so events are read three times.
    """
    enable_checkpoints(events.sparkSession)
    events = with_day(events)
    users = per_user_day(events).select("date", "user_id", "starts").checkpoint(eager=True)
    types = events.groupBy("date", "event_type").agg(
        F.count(F.lit(1)).alias("event_count"), F.sum(F.col("progress_seconds").cast("long")).alias("progress_sum"),
        F.count("progress_seconds").alias("progress_count")).checkpoint(eager=True)
    return {
        "movie_view_states": movie_view_state(events),
        "type_count_states": types.select("date", "event_type", "event_count"),
        "watch_time_states": types.where((F.col("event_type") == F.lit(FINISHED)) & (F.col("progress_count") > 0))
                                  .select("date", "progress_sum", "progress_count"),
        "user_sketch_states": user_sketch_state(users),
        "user_set_states": users.select("date", "user_id"),
        "starter_set_states": users.where("starts > 0").select("date", "user_id"),
    }


# ---- merging states -----------------------------------------------------------------------------

def merge_movie_views(states: DataFrame) -> DataFrame:
    """(date, movie_id, views) summed over batches."""
    return states.groupBy("date", "movie_id").agg(F.sum("views_count").cast("long").alias("views"))


def merge_type_counts(states: DataFrame) -> DataFrame:
    """(date, event_type, event_count) for every state date and each of the six types, 0 when absent.

    Only exact type strings count; other spellings are not folded in.
    """
    known = states.where(F.col("event_type").isin(*EVENT_TYPES))
    sums = known.groupBy("date", "event_type").agg(F.sum("event_count").alias("event_count"))
    grid = states.select("date").distinct().select(
        "date", F.explode(F.array(*[F.lit(t) for t in EVENT_TYPES])).alias("event_type"))
    return (grid.join(sums, ["date", "event_type"], "left")
            .select("date", "event_type", F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count")))


def merge_conversion(states: DataFrame) -> DataFrame:
    """(date, view_conversion) from type-count states; 0.0 without starts."""
    def summed(t: str):
        return F.sum(F.when(F.col("event_type") == F.lit(t), F.col("event_count")))
    return states.groupBy("date").agg(ratio(summed(FINISHED), summed(STARTED)).alias("view_conversion"))


def merge_processed(states: DataFrame) -> DataFrame:
    """(date, processed): every type string, all batches."""
    return states.groupBy("date").agg(F.sum("event_count").cast("long").alias("processed"))


def merge_watch_time(states: DataFrame) -> DataFrame:
    """(date, avg_watch_time_seconds): summed sums over summed counts, never a mean of means."""
    return (states.groupBy("date")
            .agg(ratio(F.sum("progress_sum"), F.sum("progress_count")).alias("avg_watch_time_seconds")))


def merge_user_sketches(states: DataFrame) -> DataFrame:
    """(date, dau) from the union of a day's sketches (same size as when built, to stay exact)."""
    return (states.groupBy("date")
            .agg(F.theta_sketch_estimate(F.theta_union_agg("user_sketch", SKETCH_LG_K)).cast("double").alias("dau")))


def top_movies_from_states(states: DataFrame, k: int = 10) -> DataFrame:
    return rank_top(merge_movie_views(states), k)


def state_report(watch: DataFrame, movies: DataFrame, types: DataFrame, k: int = 10) -> DataFrame:
    """processed, average watch time, conversion and top list per date of any state table."""
    days = (watch.select("date").union(movies.select("date")).union(types.select("date")).distinct())
    out = (days.join(merge_processed(types), "date", "left")
           .join(merge_watch_time(watch), "date", "left")
           .join(merge_conversion(types), "date", "left")
           .join(top_lists(top_movies_from_states(movies, k)), "date", "left"))
    return out.select("date",
                      F.coalesce("processed", F.lit(0)).cast("long").alias("processed"),
                      F.coalesce("avg_watch_time_seconds", F.lit(0.0)).alias("avg_watch_time_seconds"),
                      F.coalesce("view_conversion", F.lit(0.0)).alias("view_conversion"),
                      top_list_text(F.col("top")).alias("top_movies"))


def states_report(watch: DataFrame, movies: DataFrame, types: DataFrame, users: DataFrame,
                  starters: DataFrame, report_days: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The full daily report from states alone, equal to the report over the raw events.

    processed and conversion come from type counts, watch time from its sums,
    top titles from movie views, active users from the exact user sets and
    retention from the exact starter sets (merged over batches).  Default
    report days: every day with a type count, i.e. every day with events.
    """
    if report_days is None:
        report_days = types.select("date").distinct()
    dau = users.groupBy("date").agg(F.count_distinct("user_id").cast("double").alias("dau"))
    flagged = with_return_flags(starter_rows(starters))
    sizes = flagged.groupBy("date").agg(F.count(F.lit(1)).alias("cohort_size"),
                                        F.sum("back_1").alias("retained_d1"), F.sum("back_7").alias("retained_d7"))
    counts = types.groupBy("date").agg(
        F.sum("event_count").alias("processed"),
        F.sum(F.when(F.col("event_type") == F.lit(STARTED), F.col("event_count"))).alias("starts"),
        F.sum(F.when(F.col("event_type") == F.lit(FINISHED), F.col("event_count"))).alias("finishes"))
    watch_sums = watch.groupBy("date").agg(F.sum("progress_sum").alias("progress_sum"),
                                           F.sum("progress_count").alias("progress_count"))
    out = (report_days.join(counts, "date", "left").join(dau, "date", "left")
           .join(watch_sums, "date", "left").join(sizes, "date", "left")
           .join(top_lists(top_movies_from_states(movies, k)), "date", "left"))
    return out.select(
        "date",
        F.coalesce("processed", F.lit(0)).cast("long").alias("processed"),
        F.coalesce("dau", F.lit(0.0)).alias("dau"),
        ratio(F.col("progress_sum"), F.col("progress_count")).alias("avg_watch_time_seconds"),
        ratio(F.col("finishes"), F.col("starts")).alias("view_conversion"),
        ratio(F.col("retained_d1"), F.col("cohort_size")).alias("retention_d1"),
        ratio(F.col("retained_d7"), F.col("cohort_size")).alias("retention_d7"),
        F.coalesce("top", F.array().cast("array<struct<movie_id:string,views:bigint>>")).alias("top"))


# ---- compaction and checks ----------------------------------------------------------------------

def compact_movie_views(states: DataFrame) -> DataFrame:
    return states.groupBy("date", "movie_id").agg(F.sum("views_count").cast("long").alias("views_count"))


def compact_type_counts(states: DataFrame) -> DataFrame:
    return states.groupBy("date", "event_type").agg(F.sum("event_count").cast("long").alias("event_count"))


def compact_watch_time(states: DataFrame) -> DataFrame:
    return states.groupBy("date").agg(F.sum("progress_sum").cast("long").alias("progress_sum"),
                                      F.sum("progress_count").cast("long").alias("progress_count"))


def compact_user_sketches(states: DataFrame) -> DataFrame:
    return states.groupBy("date").agg(F.theta_union_agg("user_sketch", SKETCH_LG_K).alias("user_sketch"))


def reconciliation(events: DataFrame, types: DataFrame, watch: DataFrame, movies: DataFrame) -> DataFrame:
    """Per day, raw counts next to the merged state counts they should equal."""
    raw = (with_day(events).groupBy("date")
           .agg(F.count(F.lit(1)).alias("raw_events"),
                F.count(finish_progress()).alias("raw_finish_count"),
                F.count_if(is_start()).alias("raw_starts")))
    st_events = types.groupBy("date").agg(F.sum("event_count").alias("state_events"))
    st_finish = watch.groupBy("date").agg(F.sum("progress_count").alias("state_finish_count"))
    st_starts = movies.groupBy("date").agg(F.sum("views_count").alias("state_starts"))
    out = (raw.join(st_events, "date", "full").join(st_finish, "date", "full").join(st_starts, "date", "full"))
    cols = ["raw_events", "state_events", "raw_finish_count", "state_finish_count", "raw_starts", "state_starts"]
    out = out.select("date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])
    return out.withColumn("consistent", (F.col("raw_events") == F.col("state_events"))
                          & (F.col("raw_finish_count") == F.col("state_finish_count"))
                          & (F.col("raw_starts") == F.col("state_starts")))
