import math
import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from reelflow.llm.resampling import Features, largest, resample
from tests.llm.helpers import documents, prose


def test_largest_is_exact_with_ties(spark):
    rng = random.Random(2)
    values = [rng.choice([-3, 0, 5, rng.randrange(-2**45, 2**45), rng.randrange(100)]) for _ in range(500)]
    rows = spark.createDataFrame([(v,) for v in values], "key long")
    for k in (0, 1, 7, 130, 260, 499, 500, 900):
        kept = sorted((r.key for r in rows.where(largest(rows, "key", k)).collect()), reverse=True)
        bound = sorted(values, reverse=True)[min(k, len(values)) - 1] if k else max(values) + 1
        assert kept == sorted((v for v in values if v >= bound), reverse=True)


def test_features_are_all_unigrams_and_bigrams(monkeypatch):
    text = "".join(f"a{i:03}!" for i in range(300))  # 600 tokens
    whole = sorted(x for part in Features().of(text) for x in part)
    assert len(whole) == 2 * 600 - 1
    monkeypatch.setattr("reelflow.llm.resampling.BLOCK", 50)  # ends between tokens
    assert sorted(x for part in Features().of(text) for x in part) == whole


def test_good_text_outweighs_noise(spark):
    good = [prose(i, 80) for i in range(80)]
    noise = [" ".join(f"{w}%%%" for w in prose(i, 80).upper().split()) for i in range(100, 120)]
    docs = documents(spark, good + noise).withColumn("kept", F.lit("clash")).withColumn("key", F.lit(1))
    labels = spark.createDataFrame([(i,) for i in [*range(40), None, 3]], "doc_id long")
    rows = resample(docs, labels, share=.8).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(80))
    assert {r.doc_id for r in resample(docs, labels, share=.8, seed=1).collect() if r.kept} == set(range(80))


def test_draw_follows_the_weights_only_in_part(spark):
    docs = documents(spark, [prose(i, 3) for i in range(400)])
    drawn = [{r.doc_id for r in resample(docs, docs.limit(200), share=.5, seed=s).collect() if r.kept} for s in (1, 1, 2)]
    assert drawn[0] == drawn[1] != drawn[2] and len(drawn[0]) == 200


def test_weights_are_the_log_ratio_of_both_likelihoods(spark):
    texts = [prose(i, 5 + i % 40) for i in range(60)] + ["", "one", "one"]
    rows = {r.doc_id: r.log_weight for r in resample(documents(spark, texts), documents(spark, texts[:25])).collect()}

    def features(text):
        hashes = [xxhash.xxh64_intdigest(t) for t in re.findall(r"\w+|[^\w\s]+", text)]
        pairs = [(a * 0x9E3779B97F4A7C15 + b) % 2**64 for a, b in zip(hashes, hashes[1:])]
        return [h >> 48 for h in hashes + pairs]

    corpus, target = Counter(f for t in texts for f in features(t)), Counter(f for t in texts[:25] for f in features(t))
    for i, text in enumerate(texts):
        weight = 0.0
        for f in features(text):
            base = (corpus[f] + 1) / (corpus.total() + 2**16)
            weight += math.log((target[f] + 1000 * base) / (target.total() + 1000) / base)
        assert math.isclose(rows[i], weight, rel_tol=1e-9, abs_tol=1e-9)


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "a", "a"])
    none = docs.select("doc_id").limit(0)
    assert resample(docs, none, share=1).where("kept").count() == 4
    assert resample(docs.limit(0), none).count() == 0
