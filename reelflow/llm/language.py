"""Language identification with segmentation-marginalised unigram models.

Each language has a probability for every piece of a fixed public subword
vocabulary.  A word's likelihood sums over all ways to cut it into pieces,
which the forward algorithm does in one sweep; a text's likelihood is the
product over its words.  Piece probabilities are fitted by expectation
maximisation on a bounded sample of labelled documents.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from reelflow.llm.tables import text_of, written

LETTERS = re.compile(r"[^\W\d_]{1,24}")  # longer runs of letters are cut
WORD_START = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 20  # characters of one text that are split into words at once
CACHED_WORDS = 400_000
UNDETERMINED = "und"
#: Chance of any one character without a piece, the same in every language so that it decides nothing.
OTHER_CHARACTER = 1e-7


def words(text: str) -> Iterator[str]:
    for at in range(0, len(text), BLOCK):
        yield from LETTERS.findall(text[at:at + BLOCK].lower())


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> list[str]:
    """Pieces of a SentencePiece model that consist of lower-case letters, with or without the word-start mark."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p == WORD_START or (p.removeprefix(WORD_START).isalpha() and p == p.lower())})


def _codes(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    width = max(map(len, strings))
    codes = np.array(strings, f"U{width}").view(np.uint32).reshape(len(strings), width).astype(np.uint64)
    return codes, np.fromiter(map(len, strings), np.int64, len(strings))


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    sums = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        sums[:, i + 1] = sums[:, i] * BASE + codes[:, i]
    return sums


@dataclass
class PieceModel:
    """``chances[i, j]``: probability of piece i in language j; the last row is for a character without a piece."""

    languages: list[str]
    hashes: np.ndarray
    chances: np.ndarray
    longest: int

    @classmethod
    def start(cls, languages: list[str], pieces: list[str]) -> PieceModel:
        codes, lengths = _codes(pieces)
        hashes = _prefix_hashes(codes)[np.arange(len(pieces)), lengths]
        return cls(languages, np.sort(hashes), cls.normalised(np.ones((len(pieces) + 1, len(languages)))),
                   int(lengths.max()))

    @staticmethod
    def normalised(used: np.ndarray) -> np.ndarray:
        chances = used / used[:-1].sum(axis=0)
        chances[-1] = OTHER_CHARACTER
        return chances

    def lattice(self, batch: list[str]) -> tuple[list[tuple], np.ndarray]:
        """All places where pieces fit into the words, as (start, end, words, pieces) by rising end."""
        codes, lengths = _codes([WORD_START + w for w in batch])
        sums, edges = _prefix_hashes(codes), []
        powers = np.cumprod(np.full(self.longest + 1, BASE, np.uint64))
        for end in range(1, codes.shape[1] + 1):
            there = np.flatnonzero(lengths >= end)
            edges.append((end - 1, end, there, np.full(len(there), len(self.hashes))))
            for size in range(1, min(end, self.longest) + 1):
                part = sums[there, end] - sums[there, end - size] * powers[size - 1]
                at = np.minimum(np.searchsorted(self.hashes, part), len(self.hashes) - 1)
                fits = np.flatnonzero(self.hashes[at] == part)
                if len(fits):
                    edges.append((end - size, end, there[fits], at[fits]))
        return edges, lengths

    def forward(self, edges: list[tuple], lengths: np.ndarray) -> np.ndarray:
        """Probability of each word's first 0, 1, ... characters, summed over segmentations."""
        reach = np.zeros((int(lengths.max()) + 1, len(lengths), len(self.languages)))
        reach[0] = 1
        for start, end, rows, pieces in edges:
            reach[end, rows] += reach[start, rows] * self.chances[pieces]
        return reach

    def log_likelihood(self, batch: list[str]) -> np.ndarray:
        edges, lengths = self.lattice(batch)
        return np.log(self.forward(edges, lengths)[lengths, np.arange(len(batch))])

    def expected_pieces(self, batch: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in words that occur ``counts[i, j]`` times in language j."""
        edges, lengths = self.lattice(batch)
        reach, used = self.forward(edges, lengths), np.zeros_like(self.chances)
        rest = np.zeros_like(reach)
        rest[lengths, np.arange(len(batch))] = counts / reach[lengths, np.arange(len(batch))]
        for start, end, rows, pieces in reversed(edges):
            onward = self.chances[pieces] * rest[end, rows]
            rest[start, rows] += onward
            np.add.at(used, pieces, reach[start, rows] * onward)
        return used


def fit(labelled: DataFrame, vocabulary: str | None = None, sample_docs: int = 2000, rounds: int = 3) -> PieceModel | None:
    """Piece probabilities per language from (doc_id, text, lang) rows; None without any labelled text.

    About ``sample_docs`` documents of each language are used, chosen by a hash
    of their ids.  Only expected piece counts, bounded by the vocabulary, reach
    the driver.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*chain.from_iterable((F.lit(k), F.lit(min(1.0, sample_docs / sizes[k]))) for k in languages))
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = labelled.where(place < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.setdefault(lang, Counter()).update(words(text.as_py()))
            rows = [(lang, word, n) for lang, counter in found.items() for word, n in counter.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                ["lang", "word", "n"])

    counts = written(sample.mapInArrow(count, "lang string, word string, n long").groupBy("word").pivot(
        "lang", languages).agg(F.sum("n")).na.fill(0), "language-words")
    model = PieceModel.start(languages, read_pieces(vocabulary or default_vocabulary()))
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model: PieceModel = model) -> Iterator[pa.RecordBatch]:
            used = np.zeros_like(model.chances)
            for batch in batches:
                if len(batch):
                    n = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
                    used += model.expected_pieces(batch.column(0).to_pylist(), n)
            piece, lang = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(used[piece, lang])],
                                             ["piece", "lang", "used"])
        totals = counts.mapInArrow(expect, "piece long, lang long, used double").groupBy("piece", "lang").agg(
            F.sum("used").alias("used")).toPandas()
        used = np.full_like(model.chances, 0.1)
        used[totals["piece"], totals["lang"]] += totals["used"]
        model = PieceModel(languages, model.hashes, PieceModel.normalised(used), model.longest)
    return model


def identify(docs: DataFrame, model: PieceModel | None) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the language's share of the likelihood.

    Only the text decides.  A text that is null or has no letter, and any text
    when there is no model, is ``und`` with score 0.
    """
    languages = model.languages if model else []

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        table = np.empty((CACHED_WORDS, len(languages)))

        def add(total: np.ndarray, owners: list[int], sizes: list[int], found: list[str]) -> None:
            nonlocal table
            new = [w for w in set(found) if w not in known]
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                new = list(set(found))
                table = np.empty((max(CACHED_WORDS, len(new)), len(languages)))
            for at in range(0, len(new), 20_000):
                some = new[at:at + 20_000]
                table[len(known):len(known) + len(some)] = model.log_likelihood(some)
                known.update(zip(some, range(len(known), len(known) + len(some))))
            rows = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
            owner = np.repeat(owners, sizes)
            for j in range(len(languages)):
                total[:, j] += np.bincount(owner, table[rows, j], len(total))

        for batch in batches:
            total = np.zeros((len(batch), len(languages)))
            owners, sizes, found = [], [], []
            for i, text in enumerate(batch.column(1)):
                text = text.as_py()
                for at in range(0, len(text), BLOCK):
                    part = LETTERS.findall(text[at:at + BLOCK].lower())
                    owners.append(i)
                    sizes.append(len(part))
                    found += part
                    if len(found) > 200_000:
                        add(total, owners, sizes, found)
                        owners, sizes, found = [], [], []
            if found:
                add(total, owners, sizes, found)
            best = total.argmax(axis=1)
            shares = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.array(languages, object)[best], pa.string()),
                 pa.array(shares)], ["doc_id", "letters", "lang_pred", "score"])

    text = text_of()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       text.rlike(r"\p{L}").alias("letters"))
    if not model:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(score, "doc_id long, letters boolean, lang_pred string, score double").select(
        "doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(F.lit(UNDETERMINED)).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(F.lit(0.0)).alias("score"))
