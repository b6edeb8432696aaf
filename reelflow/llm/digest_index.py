"""Exact deduplication against a persistent digest index.

The index is a Parquet table bucketed and sorted by the SHA-256 of each text
with its white space removed.  A delivery of documents is reduced to one
candidate per digest, the candidates are sort-merge anti-joined with the index
(whose side needs neither a shuffle nor a sort), and what is new is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelflow.llm.tables import text_of, written
from reelflow.sources.tables import path_exists

WHITE_SPACE = r"[\x20\x09-\x0D]+"


class DigestIndex:
    """Digests of every text seen so far, at ``path``; opening an existing path continues that index.

    ``buckets`` is fixed when the index is created and kept beside it; opening
    it with another number is refused, because texts would be looked up in the
    wrong buckets.  Size it so that one bucket of the final index (about 50
    bytes a distinct text) fits in a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        settings = f"{path.rstrip('/')}-settings"
        if not path_exists(spark, settings):
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(settings)
        elif (made_with := spark.read.parquet(settings).first()[0]) != buckets:
            raise ValueError(f"the index at {path} has {made_with} buckets, not {buckets}")
        self.spark = spark
        self.buckets = buckets
        self.name = f"digest_index_{hashlib.md5(path.encode()).hexdigest()[:16]}"
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT, n_chars BIGINT) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{location}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame) -> DataFrame:
        """Index the texts of ``docs`` and return one decision per row.

        Returns doc_id, keep_id, group_size, kept and text_sha256.  Texts are
        equal when they match without white space; null counts as empty.  A
        text indexed by an earlier delivery keeps its first document.  Within a
        delivery the longest original text stays, then the smallest doc_id
        (null ids last).  ``group_size`` counts the delivery's equal texts.
        Repeated rows with one doc_id share a decision, and adding a delivery
        again changes nothing, so a failed run can be repeated.
        """
        text = text_of()
        rows = written(docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
            F.length(text).cast("long").alias("n_chars")), "text-digests")
        best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
        groups = written(rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size")).select(
            "digest", F.col("best.doc_id").alias("keep_id"), (-F.col("best.n")).alias("n_chars"), "group_size"),
            "text-groups")
        fresh = groups.join(self.table().select("digest").hint("merge"), "digest", "left_anti")
        (fresh.select("digest", "keep_id", "n_chars").repartition(self.buckets, "digest")
         .write.insertInto(self.name))
        self.spark.catalog.refreshTable(self.name)
        # Written out so that the last join shuffles both sides: Spark then splits a digest that many rows share.
        chosen = written(groups.select("digest", "group_size").join(
            self.table().select("digest", "keep_id").hint("merge"), "digest"), "text-keepers")
        return rows.join(chosen, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))
