"""Jobs on what viewers watch at once, left unfinished, or watched besides; each with a DuckDB statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import viewing
from ..sources.tables import read_source


def concurrent_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's greatest number of views open at once, and when it was first reached."""
    return viewing.concurrent_views(read_source(spark, source_dir, "view_events"))


# Counts the open views at every start and at every midnight.
CONCURRENT_VIEWS_SQL = """
WITH v AS (
  SELECT timezone('UTC', min("timestamp") FILTER (WHERE event_type = 'VIEW_STARTED')) AS s,
         timezone('UTC', max("timestamp")) AS e
  FROM view_events GROUP BY user_id, session_id HAVING s IS NOT NULL)
, instants AS (
  SELECT s AS instant FROM v
  UNION SELECT unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) FROM v)
, counted AS (
  SELECT instant, count(*) AS n FROM instants JOIN v ON s <= instant AND instant <= e GROUP BY instant)
SELECT CAST(instant AS DATE) AS date, max(n) AS peak_views, timezone('UTC', arg_min(instant, (-n, instant))) AS peak_at
FROM counted GROUP BY date
"""


def continue_watching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's unfinished movies, with the position at which to resume."""
    return viewing.continue_watching(read_source(spark, source_dir, "view_events"))


CONTINUE_WATCHING_SQL = """
WITH w AS (
  SELECT *, max("timestamp") FILTER (WHERE event_type = 'VIEW_FINISHED') OVER (PARTITION BY user_id, movie_id) AS done
  FROM view_events WHERE event_type IN ('VIEW_STARTED', 'VIEW_PAUSED', 'VIEW_RESUMED', 'VIEW_FINISHED'))
, o AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY progress_seconds IS NULL, "timestamp" DESC, progress_seconds DESC) AS pos
  FROM w WHERE done IS NULL OR "timestamp" > done)
SELECT user_id, movie_id, max("timestamp") AS last_watched_at,
       max(progress_seconds) FILTER (WHERE pos = 1) AS position_seconds
FROM o GROUP BY user_id, movie_id
"""


def movies_watched_together(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """For each movie, the others that most of its viewers also watched."""
    return viewing.movies_watched_together(read_source(spark, source_dir, "view_events"), k)


MOVIES_WATCHED_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT user_id, movie_id FROM view_events WHERE event_type = 'VIEW_STARTED')
, c AS (
  SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_viewers
  FROM s a JOIN s b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY shared_viewers DESC, other_movie_id) AS rank,
       other_movie_id, shared_viewers
FROM c QUALIFY rank <= 10
"""
