"""Jobs over the two topics and the publish requests: decoding, validation,
normalization, encoding, and the quarantine report.

Jobs that reject rows write them with a reason to a quarantine folder under
``spark.checkpoint.dir`` before returning the good rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.timeexpr import utc_day
from ..operators.partitioning import sequence_within
from ..session import new_run_dir
from ..sources import messages as M
from ..sources import requests as R
from ..sources.tables import read_source, write_partitioned

WIRE_OUTPUT = ["topic_partition", "msg_offset"] + S.EVENT_COLUMNS


def _json_messages(spark, source_dir):
    return read_source(spark, source_dir, "json_messages")


def _avro_messages(spark, source_dir):
    return read_source(spark, source_dir, "topic_messages")


def decode_json_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    classified = M.classify_json_messages(_json_messages(spark, source_dir))
    M.write_quarantine(M.quarantine_rows(classified, "json"), new_run_dir(spark, "quarantine"))
    return M.good(classified).select(*WIRE_OUTPUT)


# The same rules written for DuckDB's JSON functions.
_JSON_CHECKED = """
WITH m AS (SELECT topic_partition, msg_offset, trim(msg_value, ' ' || chr(9) || chr(10) || chr(13)) AS t
           FROM json_messages),
o AS (SELECT topic_partition, msg_offset, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM m),
f AS (
  SELECT topic_partition, msg_offset, j,
         json_type(j, '$.progress_seconds') AS pk,
         json_extract_string(j, '$.progress_seconds') AS ptext
  FROM o WHERE j IS NOT NULL),
g AS (
  SELECT *,
    CASE WHEN pk IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ptext AS BIGINT)
         WHEN pk = 'VARCHAR' AND regexp_full_match(ptext, '-?[0-9]{1,19}') THEN TRY_CAST(ptext AS BIGINT) END AS pnum
  FROM f)
SELECT topic_partition, msg_offset,
       json_extract_string(j, '$.event_id') AS event_id, json_extract_string(j, '$.user_id') AS user_id,
       json_extract_string(j, '$.movie_id') AS movie_id, json_extract_string(j, '$.event_type') AS event_type,
       json_extract_string(j, '$.timestamp') AS "timestamp", json_extract_string(j, '$.device_type') AS device_type,
       json_extract_string(j, '$.session_id') AS session_id, CAST(pnum AS INTEGER) AS progress_seconds
FROM g
WHERE json_type(j, '$.event_id') = 'VARCHAR' AND json_type(j, '$.user_id') = 'VARCHAR'
  AND json_type(j, '$.movie_id') = 'VARCHAR' AND json_type(j, '$.session_id') = 'VARCHAR'
  AND json_type(j, '$.timestamp') = 'VARCHAR'
  AND json_type(j, '$.event_type') = 'VARCHAR'
  AND json_extract_string(j, '$.event_type') IN ('VIEW_STARTED', 'VIEW_FINISHED', 'VIEW_PAUSED', 'VIEW_RESUMED',
                                                 'LIKED', 'SEARCHED')
  AND json_type(j, '$.device_type') = 'VARCHAR'
  AND json_extract_string(j, '$.device_type') IN ('MOBILE', 'DESKTOP', 'TV', 'TABLET')
  AND (pk IS NULL OR pk = 'NULL' OR pnum BETWEEN -2147483648 AND 2147483647)
"""

DECODE_JSON_MESSAGES_SQL = _JSON_CHECKED


def normalize_wire_events(spark: SparkSession, source_dir: str) -> DataFrame:
    classified = M.normalize_wire_time(M.classify_json_messages(_json_messages(spark, source_dir)))
    M.write_quarantine(M.quarantine_rows(classified, "json"), new_run_dir(spark, "quarantine"))
    return M.good(classified).select("topic_partition", "msg_offset", "event_id", "timestamp", "date")


_JSON_STORED = """
WITH d AS (""" + _JSON_CHECKED + """),
z AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})')
           THEN TRY_CAST(regexp_replace("timestamp", 'Z$', '+00:00') AS TIMESTAMPTZ)
         WHEN regexp_full_match("timestamp", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
           THEN TRY_CAST("timestamp" || '+00:00' AS TIMESTAMPTZ) END AS ts
  FROM d)
SELECT event_id, user_id, movie_id, event_type, date_trunc('second', timezone('UTC', ts)) AS "timestamp",
       device_type, session_id, progress_seconds, CAST(timezone('UTC', ts) AS DATE) AS date
FROM z WHERE ts IS NOT NULL
"""

# Good JSON messages as stored events (accepted time forms only), as the JSON ingest and a
# history load land them.
JSON_STORED_EVENTS_SQL = _JSON_STORED

NORMALIZE_WIRE_EVENTS_SQL = """
WITH d AS (""" + _JSON_CHECKED + """),
z AS (
  SELECT topic_partition, msg_offset, event_id,
    CASE WHEN regexp_full_match("timestamp", '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})')
           THEN TRY_CAST(regexp_replace("timestamp", 'Z$', '+00:00') AS TIMESTAMPTZ)
         WHEN regexp_full_match("timestamp", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
           THEN TRY_CAST("timestamp" || '+00:00' AS TIMESTAMPTZ) END AS ts
  FROM d)
SELECT topic_partition, msg_offset, event_id, date_trunc('second', timezone('UTC', ts)) AS "timestamp",
       CAST(timezone('UTC', ts) AS DATE) AS date
FROM z WHERE ts IS NOT NULL
"""


def decode_avro_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    classified = M.classify_avro_messages(_avro_messages(spark, source_dir))
    M.write_quarantine(M.quarantine_rows(classified, "avro"), new_run_dir(spark, "quarantine"))
    return M.good(classified).select(*WIRE_OUTPUT)


def encode_avro_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every stored event with member enums; the others go to the quarantine with a reason."""
    events = read_source(spark, source_dir, "view_events")
    bad = events.where(~M.encodable(events)).select(
        F.lit("view_events").alias("source"), M.encode_reason().alias("reason"), *S.EVENT_COLUMNS)
    write_partitioned(bad, new_run_dir(spark, "encode-rejects"), ["source"], mode="append")
    return M.encode_avro_messages(events)


def keyed_partition_messages(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """Topic partition by user and the dense position inside each partition, in time order."""
    events = read_source(spark, source_dir, "view_events").select("event_id", "user_id", "timestamp")
    keyed = events.withColumn("partition", F.pmod(F.hash("user_id"), F.lit(n)).cast("int"))
    return sequence_within(keyed, "partition", ["timestamp", "user_id", "event_id"], "seq").select(
        "event_id", "user_id", "timestamp", "partition", "seq")


def validate_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    classified = R.classify_requests(read_source(spark, source_dir, "event_requests"))
    write_partitioned(R.rejection_rows(classified), new_run_dir(spark, "request-rejects"), ["received_date"],
                      mode="append")
    return classified.select("request_id", "valid", "accepted")


_REQUEST_CHECKED = """
WITH o AS (SELECT request_id, batch_no, received_at,
                  CASE WHEN json_valid(trim(body, ' ' || chr(9) || chr(10) || chr(13)))
                        AND json_type(trim(body, ' ' || chr(9) || chr(10) || chr(13))) = 'OBJECT'
                       THEN trim(body, ' ' || chr(9) || chr(10) || chr(13)) END AS j FROM event_requests),
f AS (SELECT *, json_type(j, '$.progress_seconds') AS pk, json_extract_string(j, '$.progress_seconds') AS ptext FROM o),
g AS (SELECT *,
        CASE WHEN pk IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ptext AS BIGINT)
             WHEN pk = 'VARCHAR' AND regexp_full_match(ptext, '-?[0-9]{1,19}') THEN TRY_CAST(ptext AS BIGINT) END AS pnum
      FROM f),
v AS (SELECT request_id, batch_no, received_at, j, pnum,
        coalesce(j IS NOT NULL
          AND json_type(j, '$.user_id') = 'VARCHAR' AND json_type(j, '$.movie_id') = 'VARCHAR'
          AND json_type(j, '$.session_id') = 'VARCHAR'
          AND json_type(j, '$.event_type') = 'VARCHAR'
          AND json_extract_string(j, '$.event_type') IN ('VIEW_STARTED', 'VIEW_FINISHED', 'VIEW_PAUSED',
                                                         'VIEW_RESUMED', 'LIKED', 'SEARCHED')
          AND json_type(j, '$.device_type') = 'VARCHAR'
          AND json_extract_string(j, '$.device_type') IN ('MOBILE', 'DESKTOP', 'TV', 'TABLET')
          AND (pk IS NULL OR pk = 'NULL' OR pnum BETWEEN -2147483648 AND 2147483647), false) AS valid
      FROM g),
a AS (SELECT *, CASE WHEN batch_no IS NULL THEN valid
                     ELSE bool_and(valid) OVER (PARTITION BY batch_no) END AS accepted FROM v)
"""

VALIDATE_REQUESTS_SQL = _REQUEST_CHECKED + "SELECT request_id, valid, accepted FROM a"

# Name-based (MD5, version 3) event id of a request and its receive time as ISO text.
_REQUEST_EVENT = _REQUEST_CHECKED + """
, h AS (SELECT *, md5(concat_ws(chr(1), 'event-request', CAST(request_id AS VARCHAR))) AS hx,
               epoch_us(received_at) % 1000000 AS micros FROM a WHERE accepted)
, w AS (
  SELECT request_id,
         substr(hx, 1, 8) || '-' || substr(hx, 9, 4) || '-3' || substr(hx, 14, 3) || '-'
           || lower(printf('%x', (CAST(('0x' || substr(hx, 17, 1)) AS INTEGER) & 3) | 8)) || substr(hx, 18, 3)
           || '-' || substr(hx, 21, 12) AS event_id,
         json_extract_string(j, '$.user_id') AS user_id, json_extract_string(j, '$.movie_id') AS movie_id,
         json_extract_string(j, '$.event_type') AS event_type,
         strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN micros <> 0 THEN '.' || lpad(CAST(micros AS VARCHAR), 6, '0') ELSE '' END
           || '+00:00' AS "timestamp",
         json_extract_string(j, '$.device_type') AS device_type,
         json_extract_string(j, '$.session_id') AS session_id, CAST(pnum AS INTEGER) AS progress_seconds
  FROM h)
"""

ENRICH_REQUESTS_SQL = _REQUEST_EVENT + "SELECT * FROM w"


def enrich_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    classified = R.classify_requests(read_source(spark, source_dir, "event_requests"))
    return R.enrich(classified.where(F.col("accepted")))


def _both_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """(topic, topic_partition, arrived_at, reason) for every message of both topics, time form included."""
    avro = M.normalize_wire_time(M.classify_avro_messages(_avro_messages(spark, source_dir)))
    js = M.normalize_wire_time(M.classify_json_messages(_json_messages(spark, source_dir)))

    def tagged(df: DataFrame, topic: str) -> DataFrame:
        return df.select(F.lit(topic).alias("topic"), "topic_partition", "arrived_at", "reason")

    return tagged(avro, "avro").unionByName(tagged(js, "json"))


def message_rejects_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages and rejected messages per topic, partition and UTC arrival day."""
    return (_both_topics(spark, source_dir)
            .groupBy("topic", "topic_partition", utc_day(F.col("arrived_at")).alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNotNull()).alias("rejected")))


def message_reject_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected messages per topic and reason, with the first and last arrival of each kind of damage."""
    rejected = _both_topics(spark, source_dir).where(F.col("reason").isNotNull())
    return (rejected.groupBy("topic", "reason")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival")))
