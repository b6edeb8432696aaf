"""Strict JSON field checks on top of Spark's variant type.

``from_json`` silently turns numbers into strings and cannot tell a missing
field from a JSON null, so messages are parsed into a VARIANT and each field's
JSON type is checked (``schema_of_variant``) before it is extracted.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ..schemas import INT32_MAX, INT32_MIN

INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


#: Follows the text in the array it is parsed in.
END_MARK = "reelflow:end-of-text"


def parse_object(text: Column) -> Column:
    """The text as a VARIANT, or null when it is not exactly one JSON value.

    The parser stops after the first value and would ignore what follows, so the
    text is parsed as the first element of an array and a mark must come second.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    alone = (F.try_variant_get(both, "$[1]", "string") == END_MARK) & F.variant_get(both, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(both, "$[0]", "variant"))


def allow_repeated_fields(spark: SparkSession) -> None:
    """Let a JSON object name a field twice (the last one counts); by default the parser rejects it."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def kind(v: Column, name: str) -> Column:
    """JSON type of a field: 'STRING', 'BIGINT', 'DOUBLE', 'VOID' (JSON null), ...; null when absent."""
    return F.schema_of_variant(field(v, name))


def _in_int32(x: Column) -> Column:
    return x.between(INT32_MIN, INT32_MAX)


def progress_value(v: Column, name: str = "progress_seconds") -> tuple[Column, Column]:
    """(ok, value) for an optional 32-bit integer field.

    Absent or JSON null gives (true, null).  A JSON integer, or text holding
    one, inside the signed 32-bit range gives (true, value).  Fractions, other
    types and out-of-range numbers give (false, null).
    """
    k = kind(v, name)
    as_number = F.variant_get(v, f"$.{name}", "bigint")
    text = F.variant_get(v, f"$.{name}", "string")
    from_text = F.when(text.rlike(r"^-?[0-9]{1,19}\z"), text.try_cast("bigint"))
    number = (F.when(k.isin(*INTEGER_KINDS), F.when(_in_int32(as_number), as_number))
              .when(k == F.lit("STRING"), F.when(_in_int32(from_text), from_text)))
    absent = k.isNull() | (k == F.lit("VOID"))
    ok = absent | number.isNotNull()
    return ok, number.cast("int")
