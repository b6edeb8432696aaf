"""Publish requests: validation against the event request schema and
enrichment into wire events.

A request body must be one JSON object whose user_id, movie_id and
session_id are JSON strings (empty allowed), whose event_type and device_type
are exact members of their enumerations, and whose progress_seconds is
absent, null, or a 32-bit integer (as a number or as text).  Other fields are
ignored.  Requests sent together in one batch are accepted only if all of
them are valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonchecks as J
from ..functions.timeexpr import utc_day, utc_iso_text
from .messages import check_wire_json

REQUEST_STRINGS = ["user_id", "movie_id", "session_id"]


def classify_requests(requests: DataFrame) -> DataFrame:
    """Every request with its typed fields, ``reason`` (null when valid), ``valid`` and ``accepted``.

    ``accepted`` needs every row of the same batch_no to be valid; a request
    without batch_no stands alone.  The batch verdict is an aggregation per
    batch_no joined back, so a very large batch is folded map-side and the
    join can be split by adaptive skew handling (a window could not).
    """
    keep = ["request_id", "batch_no", "batch_pos", "received_at", "body"]
    J.allow_repeated_fields(requests.sparkSession)
    parsed = requests.select(*keep, J.parse_object(F.col("body")).alias("_v"))
    out = check_wire_json(parsed, "_v", REQUEST_STRINGS, keep)
    out = out.withColumn("valid", F.col("reason").isNull())
    verdicts = (out.where(F.col("batch_no").isNotNull()).groupBy("batch_no")
                .agg(F.bool_and("valid").alias("batch_valid")))
    return (out.join(verdicts, "batch_no", "left")
            .withColumn("accepted", F.col("valid") & F.coalesce(F.col("batch_valid"), F.lit(True)))
            .drop("batch_valid"))


def rejection_rows(classified: DataFrame) -> DataFrame:
    """Requests that will not be published, with the reason (a valid row of a bad batch says so)."""
    why = F.coalesce(F.col("reason"), F.lit("another request of the batch is invalid"))
    return classified.where(~F.col("accepted")).select(
        "request_id", "batch_no", "batch_pos", "received_at", "body", why.alias("reason"),
        utc_day(F.col("received_at")).alias("received_date"))


def name_based_uuid(*parts: Column, namespace: str) -> Column:
    """RFC 4122 version-3 (MD5, name-based) UUID text of the given parts.

    The same request always gets the same id, so a rerun or a replayed
    micro-batch publishes the same event id again instead of a new one.
    """
    h = F.md5(F.concat_ws("\u0001", F.lit(namespace), *[p.cast("string") for p in parts]))
    variant = F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("3"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def enrich(accepted: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Wire events of accepted requests: a stable event id and the receive time as ISO-8601 text.

    ``keep`` names request columns to carry along (for ordering a publish).
    """
    return accepted.select(
        "request_id",
        name_based_uuid(F.col("request_id"), namespace="event-request").alias("event_id"),
        "user_id", "movie_id", "event_type",
        utc_iso_text(F.col("received_at")).alias("timestamp"),
        "device_type", "session_id", "progress_seconds", *(keep or []))
