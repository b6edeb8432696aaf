"""Daily metric jobs over the landed view_events table.

Each job has a DuckDB statement of the same figure next to it
(``*_SQL``), written independently over the raw table, which the tests run
against the Spark result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohorts, daily, journeys, report
from ..sources.tables import read_source


def view_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "view_events")


# UTC day of each event, shared by the statements below.
_EVENTS_WITH_DAY = """
WITH e AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM view_events)
"""


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.daily_active_users(view_events(spark, source_dir))


DAILY_ACTIVE_USERS_SQL = _EVENTS_WITH_DAY + """
SELECT date, CAST(count(DISTINCT user_id) AS DOUBLE) AS dau FROM e GROUP BY date
"""


def daily_active_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.daily_active_users_approx(view_events(spark, source_dir))


# Sketches are exact while a day has at most 65,536 distinct users, so the exact count is the
# statement for the estimate on tables of that size.
DAILY_ACTIVE_USERS_APPROX_SQL = DAILY_ACTIVE_USERS_SQL


def avg_watch_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.avg_watch_time(view_events(spark, source_dir))


AVG_WATCH_TIME_SQL = _EVENTS_WITH_DAY + """
SELECT date,
       coalesce(CAST(sum(progress_seconds) FILTER (WHERE event_type = 'VIEW_FINISHED') AS DOUBLE)
                / nullif(count(progress_seconds) FILTER (WHERE event_type = 'VIEW_FINISHED'), 0), 0.0)
         AS avg_watch_time_seconds
FROM e GROUP BY date
"""


def event_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.event_type_counts(view_events(spark, source_dir))


EVENT_TYPE_COUNTS_SQL = _EVENTS_WITH_DAY + """
SELECT date, event_type, count(*) AS event_count FROM e GROUP BY date, event_type
"""


def view_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.view_conversion(view_events(spark, source_dir))


VIEW_CONVERSION_SQL = _EVENTS_WITH_DAY + """
SELECT date,
       coalesce(CAST(count(*) FILTER (WHERE event_type = 'VIEW_FINISHED') AS DOUBLE)
                / nullif(count(*) FILTER (WHERE event_type = 'VIEW_STARTED'), 0), 0.0) AS view_conversion
FROM e GROUP BY date
"""


def movie_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.movie_views(view_events(spark, source_dir))


MOVIE_VIEWS_SQL = _EVENTS_WITH_DAY + """
SELECT date, movie_id, count(*) AS views FROM e WHERE event_type = 'VIEW_STARTED' GROUP BY date, movie_id
"""


def top_movies(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return daily.top_movies(view_events(spark, source_dir), k)


TOP_MOVIES_SQL = _EVENTS_WITH_DAY + """
, v AS (SELECT date, movie_id, count(*) AS views FROM e WHERE event_type = 'VIEW_STARTED' GROUP BY date, movie_id)
SELECT date, CAST(rank AS INTEGER) AS rank, movie_id, views FROM (
  SELECT date, movie_id, views,
         row_number() OVER (PARTITION BY date ORDER BY views DESC, movie_id) AS rank FROM v)
WHERE rank <= 10
"""


def processed_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily.processed_count(view_events(spark, source_dir))


PROCESSED_COUNT_SQL = _EVENTS_WITH_DAY + """
SELECT date, count(*) AS processed FROM e GROUP BY date
"""


def preview_events(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Any n stored rows, unchanged: a limit with no sort reads only the first splits."""
    return view_events(spark, source_dir).limit(n)


def lookup_event(spark: SparkSession, source_dir: str, event_id: str | None = None) -> DataFrame:
    """Every stored row with this exact event id (default: the smallest stored id).

    The equality reaches the Parquet scan as a pushed filter, so row groups
    whose id statistics exclude the value are skipped.
    """
    events = view_events(spark, source_dir)
    if event_id is None:
        event_id = events.agg(F.min("event_id")).first()[0]
    return events.where(F.col("event_id") == F.lit(event_id))


LOOKUP_EVENT_SQL = """
SELECT * FROM view_events WHERE event_id = (SELECT min(event_id) FROM view_events)
"""


def lookup_landed_events(spark: SparkSession, source_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Distinct ids of a published list that are present in the event table.

    The list is a DataFrame, so it can be as long as the table itself: a
    left-semi join keeps each listed id that has a stored match, without
    multiplying by repeats on either side.  By default the list is every
    stored id plus the same ids with a suffix (which never match).
    """
    events = view_events(spark, source_dir)
    if ids is None:
        stored = events.select("event_id")
        ids = stored.union(stored.select(F.concat("event_id", F.lit("-unpublished")).alias("event_id")))
    # Events are matched with the list before they are de-duplicated, so a short list is
    # broadcast and only its own matches are exchanged.
    return events.select("event_id").join(ids.select("event_id").distinct(), "event_id", "left_semi").distinct()


LOOKUP_LANDED_EVENTS_SQL = """
SELECT DISTINCT event_id FROM view_events
"""


def cohort_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_members(view_events(spark, source_dir))


COHORT_MEMBERS_SQL = _EVENTS_WITH_DAY + """
SELECT DISTINCT date, user_id FROM e WHERE event_type = 'VIEW_STARTED'
"""


def cohort_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_size(view_events(spark, source_dir))


COHORT_SIZE_SQL = _EVENTS_WITH_DAY + """
SELECT date, count(DISTINCT user_id) AS cohort_size FROM e WHERE event_type = 'VIEW_STARTED' GROUP BY date
"""


def cohort_size_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_size_approx(view_events(spark, source_dir))


COHORT_SIZE_APPROX_SQL = _EVENTS_WITH_DAY + """
SELECT date, CAST(count(DISTINCT user_id) AS DOUBLE) AS cohort_size FROM e WHERE event_type = 'VIEW_STARTED'
GROUP BY date
"""


def retained_users(spark: SparkSession, source_dir: str, offsets: tuple[int, ...] = (1, 7)) -> DataFrame:
    return cohorts.retained_users(view_events(spark, source_dir), offsets)


_COHORT = _EVENTS_WITH_DAY + """
, c AS (SELECT DISTINCT date, user_id FROM e WHERE event_type = 'VIEW_STARTED')
"""

RETAINED_USERS_SQL = _COHORT + """
, o AS (SELECT * FROM (VALUES (1), (7)) t(offset_days))
SELECT c.date, CAST(o.offset_days AS INTEGER) AS offset_days, count(l.user_id) AS retained
FROM c CROSS JOIN o
LEFT JOIN c l ON l.user_id = c.user_id AND l.date = c.date + o.offset_days
GROUP BY c.date, o.offset_days
"""


def retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.retention(view_events(spark, source_dir))


RETENTION_SQL = _COHORT + """
, r AS (
  SELECT c.date, CAST(count(a.user_id) AS DOUBLE) / count(*) AS d1, CAST(count(b.user_id) AS DOUBLE) / count(*) AS d7
  FROM c LEFT JOIN c a ON a.user_id = c.user_id AND a.date = c.date + 1
         LEFT JOIN c b ON b.user_id = c.user_id AND b.date = c.date + 7
  GROUP BY c.date)
SELECT d.date, coalesce(r.d1, 0.0) AS d1, coalesce(r.d7, 0.0) AS d7
FROM (SELECT DISTINCT date FROM e) d LEFT JOIN r USING (date)
"""


def retention_curve(spark: SparkSession, source_dir: str, max_offset: int = 28) -> DataFrame:
    return cohorts.retention_curve(view_events(spark, source_dir), max_offset)


RETENTION_CURVE_SQL = _COHORT + """
, s AS (SELECT date, count(*) AS cohort_size FROM c GROUP BY date)
, o AS (SELECT CAST(range AS INTEGER) AS offset_days FROM range(1, 29))
, hits AS (
  SELECT c.date, o.offset_days, count(*) AS retained
  FROM c CROSS JOIN o JOIN c l ON l.user_id = c.user_id AND l.date = c.date + o.offset_days
  GROUP BY c.date, o.offset_days)
SELECT s.date, o.offset_days, s.cohort_size, coalesce(h.retained, 0) AS retained,
       CAST(coalesce(h.retained, 0) AS DOUBLE) / s.cohort_size AS rate
FROM s CROSS JOIN o LEFT JOIN hits h ON h.date = s.date AND h.offset_days = o.offset_days
"""


def daily_report(spark: SparkSession, source_dir: str, days=None, k: int = 10) -> DataFrame:
    """The full report; ``days`` (an iterable of dates) restricts the scan to what those days read,
    ``k`` is the length of the top list."""
    events = view_events(spark, source_dir)
    report_days = None
    if days is not None:
        days = list(days)
        events = report.events_for_report(events, days)
        report_days = report.days_frame(spark, days)
    return report.report_text(report.daily_report(events, report_days, k))


DAILY_REPORT_SQL = _COHORT + """
, daily AS (
  SELECT date, count(*) AS processed, count(DISTINCT user_id) AS users,
         sum(progress_seconds) FILTER (WHERE event_type = 'VIEW_FINISHED') AS progress_sum,
         count(progress_seconds) FILTER (WHERE event_type = 'VIEW_FINISHED') AS progress_count,
         count(*) FILTER (WHERE event_type = 'VIEW_STARTED') AS started,
         count(*) FILTER (WHERE event_type = 'VIEW_FINISHED') AS finished
  FROM e GROUP BY date)
, r AS (
  SELECT c.date, CAST(count(a.user_id) AS DOUBLE) / count(*) AS d1, CAST(count(b.user_id) AS DOUBLE) / count(*) AS d7
  FROM c LEFT JOIN c a ON a.user_id = c.user_id AND a.date = c.date + 1
         LEFT JOIN c b ON b.user_id = c.user_id AND b.date = c.date + 7
  GROUP BY c.date)
, ranked AS (
  SELECT date, movie_id, count(*) AS views,
         row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, movie_id) AS pos
  FROM e WHERE event_type = 'VIEW_STARTED' GROUP BY date, movie_id)
, top AS (
  SELECT date, string_agg(movie_id || ':' || CAST(views AS VARCHAR), ',' ORDER BY pos) AS movies
  FROM ranked WHERE pos <= 10 GROUP BY date)
SELECT date, processed, CAST(users AS DOUBLE) AS dau,
       coalesce(CAST(progress_sum AS DOUBLE) / nullif(progress_count, 0), 0.0) AS avg_watch_time_seconds,
       coalesce(CAST(finished AS DOUBLE) / nullif(started, 0), 0.0) AS view_conversion,
       coalesce(r.d1, 0.0) AS retention_d1, coalesce(r.d7, 0.0) AS retention_d7,
       coalesce(top.movies, '') AS top_movies
FROM daily LEFT JOIN r USING (date) LEFT JOIN top USING (date)
"""


def metric_rows(spark: SparkSession, source_dir: str, days=None, k: int = 10) -> DataFrame:
    events = view_events(spark, source_dir)
    report_days = None
    if days is not None:
        days = list(days)
        events = report.events_for_report(events, days)
        report_days = report.days_frame(spark, days)
    return report.metric_rows(report.daily_report(events, report_days, k))


def user_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.user_journeys(view_events(spark, source_dir))


USER_JOURNEYS_SQL = """
WITH s AS (
  SELECT user_id, session_id, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS events,
         string_agg(event_type, '>' ORDER BY "timestamp", event_id, event_type) AS path
  FROM (SELECT DISTINCT * FROM view_events) GROUP BY user_id, session_id)
SELECT user_id, session_id, row_number() OVER (PARTITION BY user_id ORDER BY started_at, session_id) AS session_no,
       started_at, ended_at, events, path FROM s
"""
