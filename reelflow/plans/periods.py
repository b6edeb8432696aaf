"""Reports over periods of days, from states that grow batch by batch."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import periods as P
from ..operators import rollups
from ..operators.daily import with_day
from ..session import new_run_dir
from ..sources.sketch_states import UserSpans
from ..sources.states import StateStore
from ..sources.tables import read_source
from ..sources.user_bitmaps import UserBitmaps


@dataclass(frozen=True)
class PeriodStates:
    """The daily states that any period is answered from."""

    root: str

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Add one batch of events; earlier batches are not read, and a repeated batch replaces itself."""
        StateStore(self.root).write_batch({
            "movie_view_states": rollups.movie_view_state(events), "type_count_states": rollups.type_count_state(events),
            "watch_time_states": rollups.watch_time_state(events)}, batch_id)
        UserBitmaps(self.root).add(events, batch_id)

    def report(self, spark: SparkSession, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
        """The report of the given periods; by default the 7 and the 30 days up to every day with events."""
        store = StateStore(self.root)
        watch, movies, types = (store.read(spark, f"{name}_states") for name in ("watch_time", "movie_view", "type_count"))
        if periods is None:
            wanted = P.trailing_periods(types.where(F.col("date").isNotNull()).select("date").distinct())
        else:
            wanted = spark.createDataFrame(periods, "first_date date, last_date date")
        return P.period_report(wanted, watch, movies, types, UserBitmaps(self.root).read(spark))


def period_report(spark: SparkSession, source_dir: str, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    states = PeriodStates(new_run_dir(spark, "period-states"))
    states.add(read_source(spark, source_dir, "view_events"), 0)
    return states.report(spark, periods)


PERIOD_REPORT_SQL = """
WITH e AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM view_events),
p AS (SELECT DISTINCT CAST(date - n + 1 AS DATE) AS first_date, date AS last_date
      FROM (SELECT DISTINCT date FROM e WHERE date IS NOT NULL), (VALUES (7), (30)) AS lengths(n)),
pe AS (SELECT p.*, e.* FROM p JOIN e ON e.date BETWEEN first_date AND last_date),
totals AS (
  SELECT first_date, last_date, count(*) AS processed, count(DISTINCT user_id) AS active_users,
    coalesce(avg(progress_seconds) FILTER (event_type = 'VIEW_FINISHED'), 0.0) AS avg_watch_time_seconds,
    coalesce(count(*) FILTER (event_type = 'VIEW_FINISHED') / nullif(count(*) FILTER (event_type = 'VIEW_STARTED'), 0), 0.0)
      AS view_conversion
  FROM pe GROUP BY ALL),
starters AS (SELECT DISTINCT first_date, last_date, user_id FROM pe WHERE event_type = 'VIEW_STARTED'),
again AS (
  SELECT DISTINCT s.* FROM starters s JOIN e ON e.user_id = s.user_id AND e.event_type = 'VIEW_STARTED'
    AND e.date BETWEEN last_date + 1 AND last_date + CAST(last_date - first_date + 1 AS INT)),
kept AS (
  SELECT first_date, last_date, coalesce(a.n, 0) / s.n AS retention
  FROM (SELECT first_date, last_date, count(*) AS n FROM starters GROUP BY ALL) s
  LEFT JOIN (SELECT first_date, last_date, count(*) AS n FROM again GROUP BY ALL) a USING (first_date, last_date)),
views AS (
  SELECT first_date, last_date, movie_id, count(*) AS n,
    row_number() OVER (PARTITION BY first_date, last_date ORDER BY count(*) DESC, movie_id) AS rank
  FROM pe WHERE event_type = 'VIEW_STARTED' GROUP BY first_date, last_date, movie_id),
top AS (
  SELECT first_date, last_date, string_agg(movie_id || ':' || n, ',' ORDER BY rank) AS top_movies
  FROM views WHERE rank <= 10 GROUP BY ALL)
SELECT first_date, last_date, processed, active_users, avg_watch_time_seconds, view_conversion,
  coalesce(retention, 0.0) AS retention, coalesce(top_movies, '') AS top_movies
FROM totals LEFT JOIN kept USING (first_date, last_date) LEFT JOIN top USING (first_date, last_date)
"""


def rolling_active_users(spark: SparkSession, source_dir: str, lengths: tuple[int, ...] = (7, 28, 90, 365)) -> DataFrame:
    """Distinct users of the week, four weeks, quarter and year up to every day, from a tree of sketches."""
    events = read_source(spark, source_dir, "view_events")
    spans = UserSpans(new_run_dir(spark, "user-spans"))
    spans.add(events, 0)
    return spans.count(spark, P.trailing_periods(with_day(events).where("date IS NOT NULL").select("date").distinct(), lengths))


# The sketches are exact for periods of at most 16,384 users.
ROLLING_ACTIVE_USERS_SQL = """
WITH e AS (SELECT DISTINCT user_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM view_events),
p AS (SELECT DISTINCT CAST(date - n + 1 AS DATE) AS first_date, date AS last_date
      FROM (SELECT DISTINCT date FROM e), (VALUES (7), (28), (90), (365)) AS lengths(n))
SELECT first_date, last_date, count(DISTINCT user_id) AS active_users
FROM p JOIN e ON e.date BETWEEN first_date AND last_date GROUP BY first_date, last_date
"""
