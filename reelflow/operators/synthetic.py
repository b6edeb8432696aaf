"""Session-shaped synthetic viewing events.

Every draw is a hash of (seed, session number, event slot, purpose), so the
output depends only on the parameters, never on partitioning or task order,
and is generated in parallel from ``spark.range``.

A viewing session is [SEARCHED] VIEW_STARTED (VIEW_PAUSED VIEW_RESUMED){0,2}
[LIKED] VIEW_FINISHED on one movie of five.  A search (probability 0.3) has
its own session id and movie and null progress; the start is at progress 0;
each pause adds 30..300 s and its resume repeats the value; a like
(probability 0.4) is at the current progress; the finish adds 300..7200 s.
The device is drawn again for every event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import DEVICE_TYPES
from ..sources.requests import name_based_uuid

MOVIES = [f"movie_{i:03d}" for i in range(1, 6)]
SEARCH_PROBABILITY = 0.3
LIKE_PROBABILITY = 0.4
PAUSE_STEP = (30, 300)
FINISH_STEP = (300, 7200)
MAX_GAP_SECONDS = 900
# Odd multiplier: i -> i * M mod 2^32 is a bijection, so user ids never collide.
_USER_MULTIPLIER = 2654435761


def _h(seed: int, tag: str, *cols: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)


def _draw(seed: int, tag: str, lo: int, hi: int, *cols: Column) -> Column:
    """Uniform integer in lo..hi (inclusive)."""
    return (F.lit(lo) + F.pmod(_h(seed, tag, *cols), F.lit(hi - lo + 1))).cast("long")


def _chance(seed: int, tag: str, p: float, *cols: Column) -> Column:
    return F.pmod(_h(seed, tag, *cols), F.lit(1_000_000)) < F.lit(int(p * 1_000_000))


def synthetic_sessions(spark: SparkSession, users: int, sessions_per_user: int, seed: int,
                       first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Stored-event rows of users * sessions_per_user viewing sessions starting between ``first`` and ``last``."""
    span = max(int((last - first).total_seconds()), 0)
    base = int(first.replace(tzinfo=first.tzinfo or dt.timezone.utc).timestamp())
    sid = F.col("id")
    user_idx = F.floor(sid / F.lit(sessions_per_user))
    scrambled = F.pmod((user_idx + F.lit(seed)) * F.lit(_USER_MULTIPLIER), F.lit(2 ** 32))
    user_id = F.concat(F.lit("user_"), F.lower(F.lpad(F.hex(scrambled), 8, "0")))
    movie = F.element_at(F.array(*[F.lit(m) for m in MOVIES]), _draw(seed, "movie", 1, 5, sid).cast("int"))
    search_movie = F.element_at(F.array(*[F.lit(m) for m in MOVIES]),
                                _draw(seed, "search-movie", 1, 5, sid).cast("int"))
    searched = _chance(seed, "search", SEARCH_PROBABILITY, sid)
    liked = _chance(seed, "like", LIKE_PROBABILITY, sid)
    pauses = _draw(seed, "pauses", 0, 2, sid)
    p1 = _draw(seed, "pause", *PAUSE_STEP, sid, F.lit(1))
    p2 = p1 + _draw(seed, "pause", *PAUSE_STEP, sid, F.lit(2))
    current = F.when(pauses == 0, F.lit(0).cast("long")).when(pauses == 1, p1).otherwise(p2)
    finish = current + _draw(seed, "finish", *FINISH_STEP, sid)
    session = name_based_uuid(F.lit(seed), sid, namespace="synthetic-session")
    search_session = name_based_uuid(F.lit(seed), sid, namespace="synthetic-search")

    sessions = spark.range(users * sessions_per_user).select(
        sid.alias("sid"), user_id.alias("user_id"), movie.alias("movie_id"), search_movie.alias("search_movie"),
        searched.alias("searched"), liked.alias("liked"), pauses.alias("pauses"), p1.alias("p1"), p2.alias("p2"),
        current.alias("current"), finish.alias("finish"), session.alias("session_id"),
        search_session.alias("search_session"),
        (F.lit(base) + _draw(seed, "start", 0, span, sid)).alias("t0"))

    c = F.col
    slots = [  # (slot, event_type, kept, progress, movie, session)
        (0, "SEARCHED", c("searched"), F.lit(None).cast("long"), c("search_movie"), c("search_session")),
        (1, "VIEW_STARTED", F.lit(True), F.lit(0).cast("long"), c("movie_id"), c("session_id")),
        (2, "VIEW_PAUSED", c("pauses") >= 1, c("p1"), c("movie_id"), c("session_id")),
        (3, "VIEW_RESUMED", c("pauses") >= 1, c("p1"), c("movie_id"), c("session_id")),
        (4, "VIEW_PAUSED", c("pauses") >= 2, c("p2"), c("movie_id"), c("session_id")),
        (5, "VIEW_RESUMED", c("pauses") >= 2, c("p2"), c("movie_id"), c("session_id")),
        (6, "LIKED", c("liked"), c("current"), c("movie_id"), c("session_id")),
        (7, "VIEW_FINISHED", F.lit(True), c("finish"), c("movie_id"), c("session_id")),
    ]
    offsets, total = [], F.lit(0).cast("long")
    for slot, *_ in slots:
        if slot > 0:
            total = total + _draw(seed, "gap", 1, MAX_GAP_SECONDS, c("sid"), F.lit(slot))
        offsets.append(total)
    first_offset = F.when(c("searched"), offsets[0]).otherwise(offsets[1])
    candidates = F.array(*[
        F.struct(F.lit(slot).alias("slot"), F.lit(etype).alias("event_type"), kept.alias("kept"),
                 progress.cast("int").alias("progress_seconds"), movie_col.alias("movie_id"),
                 session_col.alias("session_id"), (c("t0") + offsets[slot] - first_offset).alias("ts"))
        for slot, etype, kept, progress, movie_col, session_col in slots])
    events = sessions.select("sid", "user_id", F.explode(F.filter(candidates, lambda x: x["kept"])).alias("e"))
    device = F.element_at(F.array(*[F.lit(d) for d in DEVICE_TYPES]),
                          _draw(seed, "device", 1, len(DEVICE_TYPES), c("sid"), c("e.slot")).cast("int"))
    return events.select(
        name_based_uuid(F.lit(seed), c("sid"), c("e.slot"), namespace="synthetic-event").alias("event_id"),
        "user_id", c("e.movie_id").alias("movie_id"), c("e.event_type").alias("event_type"),
        F.timestamp_seconds(c("e.ts")).alias("timestamp"), device.alias("device_type"),
        c("e.session_id").alias("session_id"), c("e.progress_seconds").alias("progress_seconds"))
