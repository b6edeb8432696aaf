"""Small helpers shared by the text jobs: written intermediate tables and removal of documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from reelflow.session import new_run_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs no recomputation, and Spark knows the table's real size
    when it decides whether a join side is small enough to broadcast.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less the rows that ``dropped`` names.

    ``dropped`` gets the documents with a doc_id of their own for every row and
    returns those ids, so rows that share an id, or have none, are judged one by one.
    Rows are numbered in the order they are read, again each time, which saves a
    copy of all texts; so ``docs`` must be read from files or otherwise have a fixed order.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    gone = written(dropped(rows.withColumn("doc_id", F.col("_row")).drop("_row")).select(F.col("doc_id").alias("_row")), "dropped-rows")
    return rows.join(gone, "_row", "left_anti").select(*docs.columns)


def text_of(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))
