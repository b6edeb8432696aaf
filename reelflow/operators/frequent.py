"""Top movies from sketches of frequent items.

One sketch a day and batch holds the most started movies of a catalogue of any
size.  Merged sketches only name the candidates; their views are then counted
exactly, and a bound on all other movies tells on which days that is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .daily import is_start, movie_views, rank_top, with_day

TRACKED = 1000


def movie_sketch_state(events: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """(date, views, movie_sketch): the day's starts and a sketch that follows at least ``tracked`` movies."""
    return with_day(events).where(is_start()).groupBy("date").agg(
        F.count(F.lit(1)).alias("views"), F.expr(f"approx_top_k_accumulate(movie_id, {int(tracked)})").alias("movie_sketch"))


def merge_movie_sketches(states: DataFrame, tracked: int = TRACKED) -> DataFrame:
    return states.groupBy("date").agg(
        F.sum("views").alias("views"), F.expr(f"approx_top_k_combine(movie_sketch, {int(tracked)})").alias("movie_sketch"))


def frequent_movies(states: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """(date, movie_id, limit): the candidates of each day, and the most views that any other movie can have.

    A sketch with room for m movies is off by at most 3.5 / (m / 0.75) of all
    views, and it leaves out movies whose count is within twice that error.
    """
    merged = merge_movie_sketches(states, tracked)
    found = merged.select("date", F.floor(F.col("views") * (2 * 3.5 * 0.75) / tracked).alias("limit"),
                          F.explode_outer(F.expr(f"approx_top_k_estimate(movie_sketch, {int(tracked)})")).alias("found"))
    return found.select("date", F.col("found.item").alias("movie_id"), "limit")


def certain_top_movies(candidates: DataFrame, states: DataFrame, events: DataFrame, k: int = 10) -> DataFrame:
    """(date, rank, movie_id, views) of the days whose top list the candidates are certain to hold.

    That is so if the candidates have all of the day's views, or if the last
    movie listed has more than any other can have.
    """
    counted = movie_views(with_day(events).join(candidates.select("date", "movie_id"), ["date", "movie_id"], "left_semi"))
    top = rank_top(counted, k)
    last = top.groupBy("date").agg(F.max("rank").alias("listed"), F.min("views").alias("least"))
    days = (states.groupBy("date").agg(F.sum("views").alias("all_views"))
            .join(counted.groupBy("date").agg(F.sum("views").alias("counted")), "date")
            .join(candidates.groupBy("date").agg(F.max("limit").alias("limit")), "date").join(last, "date"))
    left = F.col("all_views") - F.col("counted")
    certain = (left == 0) | ((F.col("listed") == k) & (F.col("least") > F.least(left, F.col("limit"))))
    return top.join(days.where(certain).select("date"), "date", "left_semi")
