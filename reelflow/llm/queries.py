"""Corpus jobs over a folder of tables: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelflow.llm import (collocations, decontamination, digest_index, jaccard_join, language, mixing, resampling,
                          secret_ledger, simhash, suffixes)
from reelflow.session import new_run_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found."""
    hits = decontamination.benchmark_hits(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the document that stays of its equal texts, decided on a new digest index."""
    index = digest_index.DigestIndex(spark, new_run_dir(spark, "digest-index"))
    return index.add(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents repeated to smoothed source weights, in random order."""
    return mixing.mix_sources(_table(spark, source_dir, "documents"))


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: SimHash fingerprint and near-duplicate component."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def quality_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: importance weight towards documents labelled good and not toxic, and whether it is drawn."""
    good = _table(spark, source_dir, "labels").where("quality = 1 AND toxic = 0")
    return resampling.resample(_table(spark, source_dir, "documents"), good)


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: credentials found in its text, scanned through a new ledger."""
    ledger = secret_ledger.BlobLedger(spark, new_run_dir(spark, "secret-ledger"))
    found = ledger.scan(_table(spark, source_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(findings: Column | str) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("findings").alias("spans"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: predicted language, learned from three quarters of the labelled documents."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: bytes removed because 100-byte strings through them occurred earlier, and what is left."""
    found = suffixes.remove_repeats(_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per language: the 2,000 phrases that exceed chance most."""
    return collocations.collocations(_table(spark, source_dir, "documents"))


def shingle_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: distinct three-word shingles and the component of documents that share nine tenths of them."""
    return jaccard_join.jaccard_components(_table(spark, source_dir, "documents"))
