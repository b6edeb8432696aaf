import math
from collections import Counter

from pyspark.sql import functions as F

from reelflow.llm.mixing import mix_sources, source_rates
from tests.llm.helpers import DOCS


def corpus(spark, sizes):
    docs = None
    for name, n in sizes.items():
        part = spark.range(n).select((F.col("id") + 1_000_000 * len(name or "")).alias("doc_id"),
                                     F.concat(F.lit("text "), "id").alias("text"), F.lit(name).cast("string").alias("source"))
        docs = part if docs is None else docs.union(part)
    return docs


def test_shares_and_poisson_counts(spark):
    docs = corpus(spark, {"a": 20000, "bb": 2000, "ccc": 100, None: 500})
    mixed = mix_sources(docs, {"a": 1, "bb": 2, "ccc": 1}).groupBy("source", "doc_id").count().collect()
    totals = Counter()
    for r in mixed:
        totals[r["source"]] += r["count"]
    assert None not in totals
    for name, share in (("a", .25), ("bb", .5), ("ccc", .25)):
        assert abs(totals[name] - share * 22600) < 5 * math.sqrt(share * 22600)
    mean = .5 * 22600 / 2000
    counts = Counter(r["count"] for r in mixed if r["source"] == "bb")
    for k in range(2, 10):
        expected = 2000 * math.exp(-mean) * mean ** k / math.factorial(k)
        assert abs(counts[k] - expected) < 5 * math.sqrt(expected) + 1


def test_same_seed_same_mix_in_another_order_than_the_input(spark):
    docs = corpus(spark, {"a": 3000, "bb": 100})
    first, again, other = (mix_sources(docs, seed=s).select("doc_id", "copy_no").collect() for s in (1, 1, 2))
    assert first == again and sorted(first) != sorted(other)
    ids = [r.doc_id for r in first]
    assert abs(sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) - .5) < .1


def test_smoothing_gives_rates(spark):
    docs = corpus(spark, {"a": 900, "bb": 100})
    rates = {r["source"]: r.rate for r in source_rates(docs).collect()}
    assert math.isclose(rates["a"], .75 * 1000 / 900) and math.isclose(rates["bb"], .25 * 1000 / 100)
    assert {round(r.rate, 9) for r in source_rates(docs, smoothing=1).collect()} == {1.0}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None, None)] * 3 + [(1, "x", "en", "s", 1)] * 3, DOCS).withColumn(
        "copy_no", F.lit("clash"))
    mixed = mix_sources(docs, target_rows=6000)
    assert mixed.columns == docs.columns and 5000 < mixed.count() < 7000
    assert mix_sources(docs.limit(0)).count() == 0


def test_no_python_in_the_plan(spark):
    plan = mix_sources(corpus(spark, {"a": 10}))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
