"""Jobs over the rollup states: building them from events, merging them into
metrics, compacting them and checking them against the raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohorts, rollups
from ..session import new_run_dir
from ..sources.sketch_states import MovieSketches
from ..sources.states import StateStore, compact_into
from ..sources.tables import read_source
from .metrics import RETENTION_SQL, TOP_MOVIES_SQL

# Batch id under which a batch backfill writes its states.  Streaming batches
# use their own non-negative ids, so a backfill never overwrites them.
BACKFILL_BATCH_ID = -1

_DAY = """
WITH e AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM view_events)
"""


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "view_events")


def dau_sketch_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day Theta sketch states of the whole table as one batch, with each
    sketch's own estimate next to it."""
    states = rollups.user_sketch_state(_events(spark, source_dir))
    return states.select(F.lit(0).cast("long").alias("batch_id"), "date", "user_sketch",
                         F.theta_sketch_estimate("user_sketch").cast("double").alias("estimate"))


def watch_time_states_from_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.watch_time_state(_events(spark, source_dir))


WATCH_TIME_STATES_FROM_EVENTS_SQL = _DAY + """
SELECT date, CAST(sum(progress_seconds) AS BIGINT) AS progress_sum, count(*) AS progress_count
FROM e WHERE event_type = 'VIEW_FINISHED' AND progress_seconds IS NOT NULL GROUP BY date
"""


def movie_view_states_from_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.movie_view_state(_events(spark, source_dir))


MOVIE_VIEW_STATES_FROM_EVENTS_SQL = _DAY + """
SELECT date, movie_id, count(*) AS views_count FROM e WHERE event_type = 'VIEW_STARTED' GROUP BY date, movie_id
"""


def type_count_states_from_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.type_count_state(_events(spark, source_dir))


TYPE_COUNT_STATES_FROM_EVENTS_SQL = _DAY + """
SELECT date, event_type, count(*) AS event_count FROM e GROUP BY date, event_type
"""


def avg_watch_time_from_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.merge_watch_time(read_source(spark, source_dir, "watch_time_states"))


AVG_WATCH_TIME_FROM_STATES_SQL = """
SELECT date, coalesce(CAST(sum(progress_sum) AS DOUBLE) / nullif(sum(progress_count), 0), 0.0)
  AS avg_watch_time_seconds
FROM watch_time_states GROUP BY date
"""


def movie_views_from_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.merge_movie_views(read_source(spark, source_dir, "movie_view_states"))


MOVIE_VIEWS_FROM_STATES_SQL = """
SELECT date, movie_id, CAST(sum(views_count) AS BIGINT) AS views FROM movie_view_states GROUP BY date, movie_id
"""


def event_type_counts_from_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.merge_type_counts(read_source(spark, source_dir, "type_count_states"))


EVENT_TYPE_COUNTS_FROM_STATES_SQL = """
WITH t AS (SELECT * FROM (VALUES ('VIEW_STARTED'), ('VIEW_FINISHED'), ('VIEW_PAUSED'), ('VIEW_RESUMED'),
                                 ('LIKED'), ('SEARCHED')) v(event_type))
SELECT d.date, t.event_type,
       CAST(coalesce((SELECT sum(s.event_count) FROM type_count_states s
                      WHERE s.date = d.date AND s.event_type = t.event_type), 0) AS BIGINT) AS event_count
FROM (SELECT DISTINCT date FROM type_count_states) d CROSS JOIN t
"""


def view_conversion_from_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.merge_conversion(read_source(spark, source_dir, "type_count_states"))


VIEW_CONVERSION_FROM_STATES_SQL = """
SELECT date,
       coalesce(CAST(sum(event_count) FILTER (WHERE event_type = 'VIEW_FINISHED') AS DOUBLE)
                / nullif(sum(event_count) FILTER (WHERE event_type = 'VIEW_STARTED'), 0), 0.0) AS view_conversion
FROM type_count_states GROUP BY date
"""


def top_movies_from_states(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return rollups.top_movies_from_states(read_source(spark, source_dir, "movie_view_states"), k)


TOP_MOVIES_FROM_STATES_SQL = """
WITH v AS (SELECT date, movie_id, sum(views_count) AS views FROM movie_view_states GROUP BY date, movie_id)
SELECT date, CAST(rank AS INTEGER) AS rank, movie_id, CAST(views AS BIGINT) AS views FROM (
  SELECT date, movie_id, views, row_number() OVER (PARTITION BY date ORDER BY views DESC, movie_id) AS rank FROM v)
WHERE rank <= 10
"""


def state_metrics_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.state_report(read_source(spark, source_dir, "watch_time_states"),
                                read_source(spark, source_dir, "movie_view_states"),
                                read_source(spark, source_dir, "type_count_states"))


STATE_METRICS_REPORT_SQL = """
WITH days AS (SELECT date FROM watch_time_states UNION SELECT date FROM movie_view_states
              UNION SELECT date FROM type_count_states),
p AS (SELECT date, sum(event_count) AS processed,
             sum(event_count) FILTER (WHERE event_type = 'VIEW_FINISHED') AS fin,
             sum(event_count) FILTER (WHERE event_type = 'VIEW_STARTED') AS st
      FROM type_count_states GROUP BY date),
w AS (SELECT date, CAST(sum(progress_sum) AS DOUBLE) / nullif(sum(progress_count), 0) AS a
      FROM watch_time_states GROUP BY date),
v AS (SELECT date, movie_id, sum(views_count) AS views FROM movie_view_states GROUP BY date, movie_id),
r AS (SELECT date, movie_id, views, row_number() OVER (PARTITION BY date ORDER BY views DESC, movie_id) AS pos FROM v),
t AS (SELECT date, string_agg(movie_id || ':' || CAST(views AS VARCHAR), ',' ORDER BY pos) AS movies
      FROM r WHERE pos <= 10 GROUP BY date)
SELECT days.date, CAST(coalesce(p.processed, 0) AS BIGINT) AS processed,
       coalesce(w.a, 0.0) AS avg_watch_time_seconds,
       coalesce(CAST(p.fin AS DOUBLE) / nullif(p.st, 0), 0.0) AS view_conversion,
       coalesce(t.movies, '') AS top_movies
FROM days LEFT JOIN p USING (date) LEFT JOIN w USING (date) LEFT JOIN t USING (date)
"""


def rollup_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.reconciliation(_events(spark, source_dir),
                                  read_source(spark, source_dir, "type_count_states"),
                                  read_source(spark, source_dir, "watch_time_states"),
                                  read_source(spark, source_dir, "movie_view_states"))


ROLLUP_RECONCILIATION_SQL = _DAY + """
, raw AS (SELECT date, count(*) AS raw_events,
                 count(progress_seconds) FILTER (WHERE event_type = 'VIEW_FINISHED') AS raw_finish_count,
                 count(*) FILTER (WHERE event_type = 'VIEW_STARTED') AS raw_starts
          FROM e GROUP BY date)
, se AS (SELECT date, sum(event_count) AS state_events FROM type_count_states GROUP BY date)
, sf AS (SELECT date, sum(progress_count) AS state_finish_count FROM watch_time_states GROUP BY date)
, ss AS (SELECT date, sum(views_count) AS state_starts FROM movie_view_states GROUP BY date)
, days AS (SELECT date FROM raw UNION SELECT date FROM se UNION SELECT date FROM sf UNION SELECT date FROM ss)
SELECT days.date,
       CAST(coalesce(raw_events, 0) AS BIGINT) AS raw_events, CAST(coalesce(state_events, 0) AS BIGINT) AS state_events,
       CAST(coalesce(raw_finish_count, 0) AS BIGINT) AS raw_finish_count,
       CAST(coalesce(state_finish_count, 0) AS BIGINT) AS state_finish_count,
       CAST(coalesce(raw_starts, 0) AS BIGINT) AS raw_starts, CAST(coalesce(state_starts, 0) AS BIGINT) AS state_starts,
       coalesce(raw_events, 0) = coalesce(state_events, 0)
         AND coalesce(raw_finish_count, 0) = coalesce(state_finish_count, 0)
         AND coalesce(raw_starts, 0) = coalesce(state_starts, 0) AS consistent
FROM days LEFT JOIN raw USING (date) LEFT JOIN se USING (date) LEFT JOIN sf USING (date) LEFT JOIN ss USING (date)
"""


def backfill_states(events: DataFrame, store: StateStore, batch_id: int = BACKFILL_BATCH_ID) -> None:
    """Write the four states of ``events`` as one batch.  A rerun replaces the
    same (date, batch) partitions, so it never doubles a figure."""
    store.write_events_batch(events, batch_id)


def backfill_rollup_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the four states from the whole event table; return the watch-time state as written."""
    store = StateStore(new_run_dir(spark, "backfill"))
    backfill_states(_events(spark, source_dir), store)
    return store.read(spark, "watch_time_states").drop("batch_id").select("date", "progress_sum", "progress_count")


BACKFILL_ROLLUP_STATES_SQL = WATCH_TIME_STATES_FROM_EVENTS_SQL


def compact_rollup_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact the three given state tables into a new folder; return the compacted movie-view state."""
    target = new_run_dir(spark, "compacted-states")
    paths = compact_into(spark, read_source(spark, source_dir, "movie_view_states"),
                         read_source(spark, source_dir, "type_count_states"),
                         read_source(spark, source_dir, "watch_time_states"), target)
    return (spark.read.schema("movie_id string, views_count bigint, date date")
            .parquet(paths["movie_view_states"]).select("date", "movie_id", "views_count"))


COMPACT_ROLLUP_STATES_SQL = """
SELECT date, movie_id, CAST(sum(views_count) AS BIGINT) AS views_count FROM movie_view_states GROUP BY date, movie_id
"""


def retention_from_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-1 and day-7 retention estimated from one sketch of starters per day."""
    return cohorts.retention_from_sketches(cohorts.starter_sketches(_events(spark, source_dir)))


# The sketches are exact for days of at most 262,144 starters.
RETENTION_FROM_SKETCHES_SQL = RETENTION_SQL


def top_movies_from_sketches(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The most started movies of each day: sketches name the candidates, and only those are counted."""
    events = _events(spark, source_dir)
    sketches = MovieSketches(new_run_dir(spark, "movie-sketches"))
    sketches.add(events, 0)
    return sketches.top_movies(events, k).drop("from_sketch")


TOP_MOVIES_FROM_SKETCHES_SQL = TOP_MOVIES_SQL
