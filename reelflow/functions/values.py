"""Ratio, default and JSON-value expressions for the daily metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def zero_if_null(c: Column, dtype: str = "double") -> Column:
    return F.coalesce(c.cast(dtype), F.lit(0).cast(dtype))


def json_number(c: Column) -> Column:
    """A double as JSON number text (``to_json`` rejects a bare double)."""
    return c.cast("double").cast("string")


def top_list_text(top: Column) -> Column:
    """Ranked array<struct<movie_id, views>> as 'movie_id:views' joined by ','."""
    return F.coalesce(
        F.array_join(F.transform(top, lambda x: F.concat(x["movie_id"], F.lit(":"), x["views"].cast("string"))), ","),
        F.lit(""))


def top_list_json(top: Column) -> Column:
    """Ranked array<struct<movie_id, views>> as a JSON list of objects ('[]' when empty)."""
    return F.coalesce(F.to_json(F.transform(
        top, lambda x: F.struct(x["movie_id"].alias("movie_id"), x["views"].alias("views")))), F.lit("[]"))


def retention_json(d1: Column, d7: Column) -> Column:
    return F.to_json(F.struct(d1.cast("double").alias("d1"), d7.cast("double").alias("d7")))
