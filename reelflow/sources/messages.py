"""Event messages: decoding the JSON and Avro topics, encoding events as Avro,
and the quarantine for messages that cannot be ingested.

Classification never drops a row: every message comes out once, with
``reason`` null when it is good.  Callers split on ``reason`` so that good and
rejected rows together are always the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import avro, jsonchecks as J
from ..functions.timeexpr import parse_wire_time, utc_day, utc_iso_text
from .tables import write_partitioned

WIRE_STRINGS = ["event_id", "user_id", "movie_id", "session_id", "timestamp"]


def check_wire_json(parsed: DataFrame, v_col: str, required_strings: list[str], keep: list[str]) -> DataFrame:
    """Typed wire fields and ``reason`` (null when good) from a parsed VARIANT column.

    Each field's JSON kind and value are first materialized as plain columns,
    so the reason is a cheap expression over them; filtering on the reason
    then does not repeat the JSON work.
    """
    v = F.col(v_col)
    kinds = {name: J.kind(v, name).alias(f"_k_{name}")
             for name in required_strings + ["event_type", "device_type", "progress_seconds"]}
    progress_ok, progress = J.progress_value(v)
    step = parsed.select(*keep, J.is_object(v).alias("_obj"), *kinds.values(),
                         *[F.variant_get(v, f"$.{n}", "string").alias(f"_s_{n}")
                           for n in required_strings + ["event_type", "device_type"]],
                         progress_ok.alias("_p_ok"), progress.alias("progress_seconds"))

    def is_str(name):
        return F.coalesce(F.col(f"_k_{name}") == F.lit("STRING"), F.lit(False))

    checks = [(~F.col("_obj"), "malformed json or not an object")]
    checks += [(~is_str(n), f"{n} missing or not a string") for n in required_strings]
    for name, symbols in (("event_type", S.EVENT_TYPES), ("device_type", S.DEVICE_TYPES)):
        member = is_str(name) & F.coalesce(F.col(f"_s_{name}").isin(*symbols), F.lit(False))
        checks.append((~member, f"{name} missing or not a member"))
    checks.append((~F.col("_p_ok"), "progress_seconds not a 32-bit integer"))
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, text in checks[1:]:
        reason = reason.when(cond, F.lit(text))
    fields = [F.col(f"_s_{n}").alias(n) for n in required_strings + ["event_type", "device_type"]]
    return step.select(*keep, *fields, "progress_seconds", reason.alias("reason"))


def classify_json_messages(messages: DataFrame) -> DataFrame:
    """(topic_partition, msg_offset, arrived_at, msg_value, <wire fields>, reason) for every JSON message.

    Good: the trimmed text is one JSON object, the five id/time fields are JSON
    strings, both enums are exact members, and progress is absent, null, or a
    32-bit integer given as a number or as text.  Unknown fields are ignored.
    The time text is not checked here (see ``normalize_wire_time``).  Field
    values are only meaningful on good rows.
    """
    keep = ["topic_partition", "msg_offset", "arrived_at", "msg_value"]
    J.allow_repeated_fields(messages.sparkSession)
    parsed = messages.select(*keep, J.parse_object(F.col("msg_value")).alias("_v"))
    checked = check_wire_json(parsed, "_v", WIRE_STRINGS, keep)
    return checked.select(*keep, *S.EVENT_COLUMNS, "reason")


def classify_avro_messages(messages: DataFrame, schema_id: int = S.WIRE_SCHEMA_ID) -> DataFrame:
    """(topic_partition, msg_offset, arrived_at, msg_value, <wire fields>, reason) for every Avro message."""
    base = messages.select("topic_partition", "msg_offset", "arrived_at", "msg_value")
    return avro.decode_wire_event(base, "msg_value", schema_id)


def normalize_wire_time(decoded: DataFrame) -> DataFrame:
    """Turn the wire time text of decoded messages into the stored instant and its UTC day.

    Rows that were good but carry a time form that is not accepted get the
    reason 'unaccepted timestamp form'; their ``timestamp`` becomes null.
    """
    instant = parse_wire_time(F.col("timestamp"))
    out = decoded.withColumn("_ts", instant)
    out = out.withColumn("reason", F.coalesce(F.col("reason"),
                                              F.when(F.col("_ts").isNull(), F.lit("unaccepted timestamp form"))))
    return (out.withColumn("timestamp_text", F.col("timestamp"))
            .withColumn("timestamp", F.when(F.col("reason").isNull(), F.col("_ts")))
            .withColumn("date", utc_day(F.col("timestamp")))
            .drop("_ts"))


def rows_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` for which ``cond`` holds, split off by a generator instead of a filter.

    A filter on ``reason`` would be pushed below the projections that compute
    it, with every reference to a checked field replaced by the JSON work
    behind it, so each message would be parsed many times.  Exploding a
    one-element array keeps the checks in the projection, where common
    subexpressions are evaluated once per row.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in df.columns])))))


def good(classified: DataFrame) -> DataFrame:
    return rows_where(classified, F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return rows_where(classified, F.col("reason").isNotNull())


def stored_events(normalized: DataFrame) -> DataFrame:
    """Good normalized messages as event-table rows (eight stored columns plus date)."""
    return good(normalized).select(*S.EVENT_COLUMNS, "date")


def quarantine_rows(classified: DataFrame, source: str) -> DataFrame:
    """Rejected messages in the quarantine layout: where they came from, why, and the payload."""
    value = F.col("msg_value")
    payload = value if dict(classified.dtypes).get("msg_value") == "string" else F.hex(value)
    return rejected(classified).select(
        F.lit(source).alias("source"), "topic_partition", "msg_offset", "reason",
        payload.alias("payload"), "arrived_at", utc_day(F.col("arrived_at")).alias("arrival_date"))


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Append rejected rows of a batch job, partitioned by source and arrival day.

    Batch jobs write to a folder of their own run; streams instead replace
    their quarantine partition per micro-batch id (see ``streaming.ingest``).
    """
    write_partitioned(rows, path, ["source", "arrival_date"], mode="append")


def encodable(events: DataFrame) -> Column:
    """True for stored events whose enums are exact members (only those can be written as Avro)."""
    return (F.coalesce(F.col("event_type").isin(*S.EVENT_TYPES), F.lit(False))
            & F.coalesce(F.col("device_type").isin(*S.DEVICE_TYPES), F.lit(False)))


def encode_reason() -> Column:
    return (F.when(~F.coalesce(F.col("event_type").isin(*S.EVENT_TYPES), F.lit(False)),
                   F.lit("event_type not a member"))
            .when(~F.coalesce(F.col("device_type").isin(*S.DEVICE_TYPES), F.lit(False)),
                  F.lit("device_type not a member")))


def avro_value(schema_id: int = S.WIRE_SCHEMA_ID, timestamp_text: Column | None = None) -> Column:
    """Framed Avro bytes of the event in the current row (timestamp written as UTC ISO text)."""
    cols = {c: F.col(c) for c in S.EVENT_COLUMNS}
    cols["timestamp"] = timestamp_text if timestamp_text is not None else utc_iso_text(F.col("timestamp"), False)
    return avro.encode_wire_event(cols, schema_id)


def encode_avro_messages(events: DataFrame, schema_id: int = S.WIRE_SCHEMA_ID) -> DataFrame:
    """(msg_key, msg_value) for every encodable stored event; repeats give repeated messages."""
    # The time text is a column of its own, since the encoding refers to it more than once.
    timed = events.where(encodable(events)).withColumn("_time", utc_iso_text(F.col("timestamp"), False))
    return timed.select(F.col("user_id").cast("binary").alias("msg_key"),
                        avro_value(schema_id, F.col("_time")).alias("msg_value"))
