"""A training corpus from raw documents: known languages, no duplicates, no benchmark text, mixed sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelflow.llm import decontamination, language, mixing, simhash
from reelflow.llm.digest_index import DigestIndex
from reelflow.llm.tables import without, written
from reelflow.session import new_run_dir

LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; the model learns from the labelled ones among them.

    Without any label there is nothing to recognise languages by, and all documents stay.
    """
    def unknown(rows: DataFrame) -> DataFrame:
        model = language.fit(rows)
        if model is None:
            return rows.limit(0)
        return language.identify(rows, model).where(
            (F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SCORE))
    return without(docs, unknown)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, decided on a digest index of its own."""
    return without(docs, lambda rows: DigestIndex(spark, new_run_dir(spark, "digest-index")).add(rows).where("NOT kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without(docs, lambda rows: simhash.near_duplicates(rows).where("doc_id <> component_id"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to the sources' target weights, in random order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table; each one's output is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
