import os

import numpy as np
from pyspark.sql import functions as F

from reelflow.llm import language
from reelflow.llm.language import PieceModel
from tests.llm.helpers import DOCS, documents


def test_forward_sums_every_segmentation():
    pieces = ["▁", "▁a", "a", "b", "ab", "ba", "aba", "▁ab", "c"]
    model = PieceModel.start(["x", "y"], pieces)
    rng = np.random.default_rng(1)
    model.chances = PieceModel.normalised(rng.random((len(pieces) + 1, 2)))
    order = np.argsort([language._prefix_hashes(language._codes([p])[0])[0, -1] for p in pieces])
    chance = {pieces[p]: model.chances[i] for i, p in enumerate(order)}

    def total(word):
        if not word:
            return np.ones(2)
        found = [chance[word[:n]] * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in chance]
        return sum(found) + language.OTHER_CHARACTER * total(word[1:])
    words = ["ababa", "a", "cab", "zab", "bbbb"]
    assert np.allclose(np.exp(model.log_likelihood(words)), [total("▁" + w) for w in words])
    used = model.expected_pieces(words, np.ones((len(words), 2)))
    assert used.sum() >= 2 * len(words)  # every word uses a piece at least


def test_held_out_accuracy(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = language.identify(docs.where(held_out), language.fit(docs.where(~held_out), sample_docs=50))
    rows = found.join(docs, "doc_id").select("lang", "lang_pred", "score").collect()
    assert len(rows) > 50 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r["lang"] == r.lang_pred for r in rows) > .97 * len(rows)


def test_odd_rows(spark):
    train = documents(spark, ["the cat and the dog"] * 5).union(documents(spark, ["der hund und die katze"] * 5, 10, lang="de"))
    model = language.fit(train)
    texts = ["the dog " * 200_000, None, "", "123 $%", "½", "und die", "x" * 5000]
    docs = documents(spark, texts).withColumn("lang_pred", F.lit("clash")).withColumn("score", F.lit(9))
    found = [(r.lang_pred, r.score) for r in language.identify(docs, model).orderBy("doc_id").collect()]
    assert [p for p, _ in found[:6]] == ["en", "und", "und", "und", "und", "de"] and found[1][1] == 0
    assert language.identify(docs.limit(0), model).count() == 0
    unlabelled = spark.createDataFrame([(1, "text", None, None, None)], DOCS)
    assert language.fit(unlabelled) is None
    assert language.identify(unlabelled, None).first().lang_pred == "und"
