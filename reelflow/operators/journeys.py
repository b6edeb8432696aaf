"""User journeys: each user's sessions in order, with the steps taken in each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import EVENT_COLUMNS
from .partitioning import sequence_within


def user_journeys(events: DataFrame) -> DataFrame:
    """One row per (user_id, session_id): its number among the user's sessions, its span, events and path.

    Repeated rows count once.  ``path`` joins the event types in time order,
    ties by event id.  Sessions are numbered from 1 by start, ties by
    session id; a user with very many sessions is numbered by several tasks.
    """
    steps = F.array_sort(F.collect_list(F.struct("timestamp", "event_id", "event_type")))
    sessions = events.select(*EVENT_COLUMNS).distinct().groupBy("user_id", "session_id").agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("events"), F.array_join(steps["event_type"], ">").alias("path"))
    numbered = sequence_within(sessions, "user_id", ["started_at", "session_id"], "position", few_groups=False)
    return numbered.select("user_id", "session_id", (F.col("position") + 1).alias("session_no"),
                           "started_at", "ended_at", "events", "path")
