"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate that brings it to its target share.  A
document's number of copies is drawn by inverting a Poisson distribution with
that mean at a uniform number hashed from the seed and the document, so a rerun
or a recomputed task draws the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelflow.llm.tables import written

#: A larger mean is drawn as a sum of this many copies at most per draw, where exp(-mean) is still exact.
MEAN_PER_DRAW = 32
#: Rates are broadcast up to this many sources; beyond it Spark joins them by a shuffle.
BROADCAST_SOURCES = 10_000


def _uniform(*parts: Column) -> Column:
    """A number above 0 and below 1 from 52 bits of the parts' hash."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5,
                 target_rows: int | None = None) -> DataFrame:
    """Mean copies per document of each source: source, n_docs, rate.

    ``weights`` gives the sources' target shares (any scale; sources not named
    get none).  Without it, shares follow document counts to the power
    ``smoothing``: 1 keeps the natural mix, 0 makes sources equal.
    ``target_rows`` is the expected size of the mix, by default that of ``docs``.
    """
    counts = written(docs.groupBy("source").agg(F.count("*").alias("n_docs")), "source-counts")
    if weights is None:
        weight = F.pow("n_docs", F.lit(float(smoothing)))
    else:
        weight = F.lit(0.0)
        for name, share in weights.items():
            weight = F.when(F.col("source") == name, F.lit(float(share))).otherwise(weight)
    shares = counts.select("source", "n_docs", weight.alias("weight"))
    total, rows = shares.agg(F.sum("weight"), F.sum("n_docs")).first()
    size = rows if target_rows is None else target_rows
    rate = F.col("weight") * F.lit(float(size or 0)) / F.col("n_docs") / F.lit(float(total or 1))
    return shares.select("source", "n_docs", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5,
                target_rows: int | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with each document repeated by its draw, in a global random order.

    The column ``copy_no`` numbers a document's copies from 1 (it replaces a
    column of that name).  Null is a source of its own.  Repeated rows draw the
    same number; documents without an id are told apart by their text.
    """
    draws = F.greatest(F.ceil(F.col("rate") / MEAN_PER_DRAW), F.lit(1)).cast("int")
    per_draw = F.col("rate") / draws
    first = F.exp(-per_draw)
    # Distribution function at 0, 1, ... up to where the rest is below a double's precision.
    last = F.ceil(per_draw + 12 * F.sqrt(per_draw) + 20).cast("int")
    steps = F.aggregate(
        F.sequence(F.lit(1), last),
        F.struct(first.alias("p"), F.array(first).alias("below")),
        lambda done, k: F.struct(
            (done["p"] * per_draw / k).alias("p"),
            F.concat(done["below"], F.array(F.element_at(done["below"], -1) + done["p"] * per_draw / k)).alias("below")),
        lambda done: done["below"])
    rates = written(source_rates(docs, weights, smoothing, target_rows).where("rate > 0").select(
        F.col("source").alias("_mix_source"), draws.alias("_mix_draws"), steps.alias("_mix_below")), "source-rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    name = F.coalesce(F.col("doc_id").cast("string"), F.col("text"))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("_mix_draws")), F.lit(0),
        lambda n, draw: n + F.size(F.filter(
            "_mix_below", lambda below: below < _uniform(F.lit(seed), draw, name))))
    kept = [c for c in docs.columns if c != "copy_no"]
    mixed = (docs.join(rates, F.col("source").eqNullSafe(F.col("_mix_source")))
             .withColumn("_mix_copies", copies).where("_mix_copies > 0")
             .select(*kept, F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))).alias("copy_no")))
    place = F.xxhash64(F.lit(seed), F.lit("place"), name, "copy_no")
    return (mixed.withColumn("_mix_place", place).repartition("_mix_place").sortWithinPartitions("_mix_place")
            .drop("_mix_place"))
