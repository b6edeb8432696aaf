"""Schemas and enumerations of the event model.

Each schema is declared once and passed to every reader, so nothing is
inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Event types in wire (Avro enum) order; the index is what Avro encodes.
EVENT_TYPES = ["VIEW_STARTED", "VIEW_FINISHED", "VIEW_PAUSED", "VIEW_RESUMED", "LIKED", "SEARCHED"]
# Device types in wire (Avro enum) order.
DEVICE_TYPES = ["MOBILE", "DESKTOP", "TV", "TABLET"]

STARTED = "VIEW_STARTED"
FINISHED = "VIEW_FINISHED"
# Types that say where in a movie a viewer is.
WATCHING = [STARTED, "VIEW_PAUSED", "VIEW_RESUMED", FINISHED]

# Names of the five stored daily metrics, in the order a report writes them.
METRIC_NAMES = ["dau", "avg_watch_time_seconds", "top_movies", "view_conversion", "retention"]

# Avro schema id placed in the 5-byte message header.
WIRE_SCHEMA_ID = 1

INT32_MIN = -2147483648
INT32_MAX = 2147483647

EVENT_COLUMNS = ["event_id", "user_id", "movie_id", "event_type", "timestamp",
                 "device_type", "session_id", "progress_seconds"]

STORED_EVENT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("progress_seconds", T.IntegerType()),
])

# The event table adds the UTC day it is partitioned by.
EVENT_TABLE = T.StructType(STORED_EVENT.fields + [T.StructField("date", T.DateType())])

# Wire events carry time as ISO-8601 text.
WIRE_EVENT = T.StructType([
    f if f.name != "timestamp" else T.StructField("timestamp", T.StringType())
    for f in STORED_EVENT.fields
])

REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("batch_pos", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

AVRO_MESSAGE = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("arrived_at", T.TimestampType()),
])

JSON_MESSAGE = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

MOVIE_VIEW_STATE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("views_count", T.LongType()),
])

TYPE_COUNT_STATE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_count", T.LongType()),
])

WATCH_TIME_STATE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("progress_sum", T.LongType()),
    T.StructField("progress_count", T.LongType()),
])

USER_SKETCH_STATE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("user_sketch", T.BinaryType()),
])

# Exact per-batch sets: distinct users of a day, and distinct users who started a view that day.
USER_SET_STATE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.StringType()),
])
STARTER_SET_STATE = USER_SET_STATE

METRICS = T.StructType([
    T.StructField("metric_date", T.DateType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("computed_at", T.TimestampType()),
])

REJECT = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
])
