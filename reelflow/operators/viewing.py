"""What viewers are in the middle of: open views over time, unfinished movies, movies with common viewers.

Ids and event types compare exactly, and repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeexpr import utc_day
from ..schemas import WATCHING
from .daily import is_finish, is_start

DAY = 86_400_000_000  # microseconds
MINUTE = 60_000_000
#: Movies of one user that a task pairs with the user's other movies at a time.
MOVIES_PER_PART = 1000


def concurrent_views(events: DataFrame) -> DataFrame:
    """Per UTC day the greatest number of views open at one instant, and the earliest such instant.

    A view is a (user_id, session_id) with a start.  It is open from its first
    start to its last event, both included, on every day it touches.

    Changes are summed per instant first, then run up within each minute and
    over the minutes of a day, so a busy day is shared by many tasks.
    """
    at = F.unix_micros("timestamp")
    views = events.groupBy("user_id", "session_id").agg(
        F.min(F.when(is_start(), at)).alias("start"), F.max(at).alias("end")).where("start IS NOT NULL")
    first, last = (F.unix_date(utc_day(F.timestamp_micros(c))).cast("long") for c in ("start", "end"))
    pieces = views.select("start", "end", F.explode(F.sequence(first, last)).alias("day"))
    opened = F.greatest("start", F.col("day") * DAY)
    closed = F.least(F.col("end") + 1, (F.col("day") + 1) * DAY)  # the first instant at which it is no longer open
    changes = pieces.select("day", F.inline(F.array(
        F.struct(opened.alias("at"), F.lit(1).cast("long").alias("change")),
        F.struct(closed.alias("at"), F.lit(-1).cast("long").alias("change")))))
    minute = F.floor((F.col("at") - F.col("day") * DAY) / MINUTE)
    instants = changes.groupBy("day", minute.alias("minute"), "at").agg(F.sum("change").alias("change"))
    within = Window.partitionBy("day", "minute").orderBy("at")
    minutes = instants.withColumn("open", F.sum("change").over(within)).groupBy("day", "minute").agg(
        F.sum("change").alias("change"), F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak"))
    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    days = minutes.select("day", F.struct((carried + F.col("peak.open")).alias("open"), "peak.before").alias("peak"))
    peak_at = F.timestamp_micros(-F.col("peak.before"))
    return days.groupBy("day").agg(F.max("peak").alias("peak")).select(
        utc_day(peak_at).alias("date"), F.col("peak.open").alias("peak_views"), peak_at.alias("peak_at"))


def continue_watching(events: DataFrame) -> DataFrame:
    """Per user and movie begun but not finished since: when it was last watched, and where to resume.

    Only events after the latest finish count, whatever session or device they
    come from.  The position is that of the latest such event that has one.
    One aggregation finds all of it, since the latest event of a pair is open
    exactly if it is later than the latest finish.
    """
    watching = events.where(F.col("event_type").isin(*WATCHING))
    place = F.when(F.col("progress_seconds").isNotNull(), F.struct("timestamp", "progress_seconds"))
    pairs = watching.groupBy("user_id", "movie_id").agg(
        F.max("timestamp").alias("last_watched_at"), F.max(F.when(is_finish(), F.col("timestamp"))).alias("finished_at"),
        F.max(place).alias("place"))

    def is_open(time: str):
        return F.col("finished_at").isNull() | (F.col(time) > F.col("finished_at"))

    return pairs.where(is_open("last_watched_at")).select(
        "user_id", "movie_id", "last_watched_at",
        F.when(is_open("place.timestamp"), F.col("place.progress_seconds")).alias("position_seconds"))


def movies_watched_together(events: DataFrame, k: int = 10) -> DataFrame:
    """For each movie the ``k`` others with the most viewers in common, ties by movie id.

    Each two movies of a user meet once and are counted within the task before
    anything is exchanged.  A user who watched very many movies is split into
    parts that different tasks pair with the rest.
    """
    seen = events.where(is_start()).select("user_id", "movie_id").distinct()
    seen = seen.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("user_id"))).where("n > 1")
    parts = F.ceil(F.col("n") / MOVIES_PER_PART)
    one = seen.select("user_id", F.pmod(F.xxhash64("movie_id"), parts).alias("part"), "movie_id")
    other = seen.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"),
                        F.col("movie_id").alias("other_movie_id"))
    shared = one.join(other, ["user_id", "part"]).where("movie_id < other_movie_id").groupBy(
        "movie_id", "other_movie_id").agg(F.count(F.lit(1)).alias("shared_viewers"))
    both = shared.select(F.inline(F.array(
        F.struct("movie_id", "other_movie_id", "shared_viewers"),
        F.struct(F.col("other_movie_id").alias("movie_id"), F.col("movie_id").alias("other_movie_id"), "shared_viewers"))))
    rank = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("shared_viewers"), "other_movie_id"))
    return both.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "movie_id", "rank", "other_movie_id", "shared_viewers")
