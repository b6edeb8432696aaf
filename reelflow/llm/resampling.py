"""Quality selection by importance resampling.

Two generative models over hashed word unigrams and bigrams, one of good
documents and one of the whole corpus, give every document the log ratio of its
two likelihoods.  Adding Gumbel noise and taking the k largest draws k documents
without replacement in proportion to that ratio.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from reelflow.llm.tables import text_of, written

BUCKETS = 1 << 16
TOKEN = re.compile(r"\w{1,64}|[^\w\s]{1,8}")
BLOCK = 1 << 20
CACHED_TOKENS = 500_000
#: Sampling keys are whole numbers of this fraction, so that ranks are exact.
KEY_UNIT = 1 << 20


class Features:
    """Bucket numbers of a text's unigrams and bigrams, with the hashes of recent tokens kept."""

    def __init__(self) -> None:
        self.hashes: dict[str, int] = {}

    def of(self, text: str) -> Iterator[np.ndarray]:
        """Blocks of bucket numbers; together they cover the whole text."""
        last = np.empty(0, np.uint64)
        for at in range(0, len(text), BLOCK):
            tokens = TOKEN.findall(text[at:at + BLOCK])
            if len(self.hashes) > CACHED_TOKENS:
                self.hashes.clear()
            for t in set(tokens):
                if t not in self.hashes:
                    self.hashes[t] = xxhash.xxh64_intdigest(t)
            ones = np.fromiter(map(self.hashes.__getitem__, tokens), np.uint64, len(tokens))
            joined = np.concatenate((last, ones))
            twos = joined[:-1] * np.uint64(0x9E3779B97F4A7C15) + joined[1:]
            last = ones[-1:] if len(ones) else last
            yield np.concatenate((ones, twos)) >> np.uint64(48)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows of the ``text`` column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, features, held, size = np.zeros(BUCKETS, np.int64), Features(), [], 0
        for batch in batches:
            for text in batch.column(0):
                for found in features.of(text.as_py()):
                    held.append(found)
                    size += len(found)
                    if size > BLOCK:
                        total += np.bincount(np.concatenate(held).astype(np.int64), minlength=BUCKETS)
                        held, size = [], 0
        if held:
            total += np.bincount(np.concatenate(held).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(text_of().alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS)
    total[rows["bucket"]] = rows["n"]
    return total


def largest(rows: DataFrame, key: str, k: int) -> Column:
    """A condition that holds for the ``k`` largest values of the whole-number column ``key``, and ties with the last.

    The bound is found digit by digit from counts, so no rows are sorted or gathered.
    """
    prefix, need = None, k
    if k <= 0:
        return F.lit(False)
    for shift in (48, 32, 16, 0):
        digit = F.shiftright(F.col(key), shift)
        part = rows if prefix is None else rows.where(F.shiftright(F.col(key), shift + 16) == prefix)
        counts = sorted(part.groupBy(digit.alias("digit")).count().collect(), reverse=True)
        for digit_value, n in counts:
            prefix = digit_value
            if n >= need:
                break
            need -= n
        else:
            return F.lit(True)  # fewer than k rows
    return F.col(key) >= F.lit(prefix)


def resample(docs: DataFrame, target_ids: DataFrame, share: float = 0.8, target_docs: int = 20_000,
             seed: int = 29) -> DataFrame:
    """One row per document: doc_id, log_weight and kept.

    ``target_ids`` names good documents by doc_id; about ``target_docs`` of
    them, chosen by hash, fit the target model, and every document the corpus
    model.  ``share`` of all rows are kept.  The weight is the log ratio of the
    text's likelihoods under the two models, summed over all its features, so
    long texts are weighed with more certainty than short ones: raise ``share``
    to keep more of those that lean only slightly away from the target.
    Null and empty texts weigh 0; ties with the last kept row stay.  A token that
    crosses a border between blocks of 1,048,576 characters counts as two.
    """
    ids = target_ids.select(F.col("doc_id").alias("_target")).where("_target IS NOT NULL").distinct()
    n = ids.count()
    place = F.pmod(F.xxhash64(F.lit("target"), "_target"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = ids.where(place < F.lit(target_docs / max(n, 1)))  # about target_docs ids: small enough to broadcast
    corpus = bucket_counts(docs)
    target = bucket_counts(docs.join(F.broadcast(sample), docs["doc_id"] == sample["_target"], "left_semi"))
    # The corpus model smooths the target's, so a bucket the sample lacks is rare there rather than impossible.
    base = (corpus + 1) / (corpus + 1).sum()
    ratio = np.log((target + 1000 * base) / (target.sum() + 1000)) - np.log(base)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            weights = np.zeros(len(batch))
            for i, text in enumerate(batch.column(1)):
                weights[i] = sum(ratio[found].sum() for found in features.of(text.as_py()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(weights)],
                                             ["doc_id", "mark", "log_weight"])

    text = text_of()
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("mark"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "mark"), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    noisy = F.col("log_weight") - F.log(-F.log(uniform))
    rows = written(weighed.mapInArrow(weigh, "doc_id long, mark long, log_weight double").select(
        "doc_id", "log_weight", F.floor(noisy * KEY_UNIT).alias("key")), "importance-weights")
    return rows.select("doc_id", "log_weight", largest(rows, "key", round(share * rows.count())).alias("kept"))
