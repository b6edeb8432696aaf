"""Small sketch states on disk, one partition for each batch of events.

A repeated batch replaces what it wrote before, and earlier batches are never
read when one is added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.daily import top_movies, with_day
from ..operators.frequent import TRACKED, certain_top_movies, frequent_movies, movie_sketch_state
from ..operators.spans import SPAN_LG_K, span_states, users_of_periods
from ..session import new_run_dir
from .tables import write_partitioned


def _write(states: DataFrame, path: str, batch_id: int) -> None:
    write_partitioned(states.withColumn("batch_id", F.lit(int(batch_id)).cast("long")), path, ["batch_id"])


@dataclass(frozen=True)
class MovieSketches:
    """Sketches of each day's most started movies at ``path``."""

    path: str
    tracked: int = TRACKED

    def add(self, events: DataFrame, batch_id: int) -> None:
        _write(movie_sketch_state(events, self.tracked), self.path, batch_id)

    def top_movies(self, events: DataFrame, k: int = 10) -> DataFrame:
        """(date, rank, movie_id, views, from_sketch) of ``events``, all of which must have been added.

        Days on which no sketch can tell the top movies from the rest have all
        their movies counted, so the lists are exact.  Candidates and certain
        lists are small; they are written out, so Spark knows that when it
        chooses how to join them with the events.
        """
        spark, work = events.sparkSession, new_run_dir(events.sparkSession, "frequent-movies")
        states, events = spark.read.parquet(self.path), with_day(events)
        frequent_movies(states, self.tracked).write.parquet(f"{work}/candidates")
        certain_top_movies(spark.read.parquet(f"{work}/candidates"), states, events, k).write.parquet(f"{work}/certain")
        certain = spark.read.parquet(f"{work}/certain")
        open_days = states.select("date").distinct().join(certain, "date", "left_anti")
        others = top_movies(events.join(open_days, "date", "left_semi"), k)
        return certain.withColumn("from_sketch", F.lit(True)).unionByName(others.withColumn("from_sketch", F.lit(False)))


@dataclass(frozen=True)
class UserSpans:
    """The tree of user sketches at ``path``."""

    path: str
    lg_k: int = SPAN_LG_K

    def add(self, events: DataFrame, batch_id: int) -> None:
        _write(span_states(events, self.lg_k), self.path, batch_id)

    def count(self, spark: SparkSession, periods: DataFrame) -> DataFrame:
        """(first_date, last_date, active_users) of any periods."""
        return users_of_periods(periods, spark.read.parquet(self.path), self.lg_k)
