"""Phrase collocations per language, counted in HAT-tries.

Each task keeps the phrases it meets in a shallow trie over word numbers whose
leaves are hash containers; a container that grows too large bursts into one
container per next word.  When the trie holds too many phrases, its largest
subtrees leave it whole, as sorted runs.  The runs of all tasks are written,
dealt out by ranges of phrases, so that a common first word is shared by
several tasks, and merged there.

A phrase is frequent only if all its parts are.  So earlier passes count hashes
of words, of pairs of frequent words and of triples of frequent pairs, and leave
a bit filter of fixed size each; only phrases whose parts all pass reach the
tries.  A false match costs some counting and changes no result.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from reelflow.llm.tables import text_of, written

MAX_WORDS = 5
BREAK = b"\xff"  # never part of UTF-8, so it can mark the end of a piece
TO_WORDS = bytes.maketrans(string.ascii_uppercase.encode() + b".,;:!?\n\x0b\x0c\r\t",
                           string.ascii_lowercase.encode() + BREAK * 10 + b" ")
HASH_BITS = 40
FILTER_BITS = 1 << 26
FILTERED_WORDS = 3
WORDS_AT_ONCE = 1 << 20


class Container(dict):
    """Counts of phrases by the big-endian 32-bit numbers of the words that the path to it does not hold."""

    __slots__ = ()


class HatTrie:
    """Phrase counts; an inner node maps the next word's number to a node or container, and -1 to its own count."""

    def __init__(self, burst: int = 1 << 14):
        self.burst, self.root, self.size = burst, {}, 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add distinct phrases, the rows of a matrix of word numbers in ascending order."""
        if len(phrases):
            self.size += self._add(self.root, phrases, counts)

    def _add(self, node: dict, phrases: np.ndarray, counts: np.ndarray) -> int:
        """Returns how many of the phrases are new."""
        first, width = phrases[:, 0], phrases.shape[1] - 1
        starts = np.flatnonzero(np.concatenate(([True], first[1:] != first[:-1])))
        keys = np.ascontiguousarray(phrases[:, 1:], ">u4").view(f"V{4 * width}").ravel().tolist() if width else [b""] * len(first)
        numbers, new = counts.tolist(), 0
        for word, a, b in zip(first[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(first)]):
            child = node.get(word)
            if child is None:
                child = node[word] = Container()
            if type(child) is dict:  # burst before: one level deeper
                if width:
                    new += self._add(child, phrases[a:b, 1:], counts[a:b])
                else:
                    new += -1 not in child
                    child[-1] = child.get(-1, 0) + numbers[a]
                continue
            before = len(child)
            for key, n in zip(keys[a:b], numbers[a:b]):
                child[key] = child.get(key, 0) + n
            new += len(child) - before
            if len(child) > self.burst:
                node[word] = self._burst(child)
        return new

    @staticmethod
    def _burst(container: Container) -> dict:
        node: dict = {}
        for key, n in container.items():
            if key:
                node.setdefault(int.from_bytes(key[:4], "big"), Container())[key[4:]] = n
            else:
                node[-1] = n
        return node

    def _phrases(self, node: dict | int, path: bytes) -> Iterator[tuple[bytes, int]]:
        if type(node) is int:
            yield path, node
        elif type(node) is Container:
            yield from ((path + key, node[key]) for key in sorted(node))
        else:
            for word in sorted(node):
                yield from self._phrases(node[word], path if word == -1 else path + word.to_bytes(4, "big"))

    def _count(self, node: dict | int) -> int:
        return 1 if type(node) is int else len(node) if type(node) is Container else sum(map(self._count, node.values()))

    def spill(self, keep: int = 0) -> Iterator[tuple[bytes, int]]:
        """Remove the largest subtrees until at most ``keep`` phrases are left; yields their phrases and counts."""
        sizes = {word: self._count(node) for word, node in self.root.items()}
        gone = []
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep:
                break
            gone.append(word)
            self.size -= sizes[word]
        for word in sorted(gone):
            yield from self._phrases(self.root.pop(word), word.to_bytes(4, "big"))


def distinct_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of equally long columns of 32-bit numbers, in ascending order, and their counts."""
    code, ranks = columns[0], []
    for column in columns[1:-1]:  # replace the columns so far by the rank of their values
        known, code = np.unique(code << 32 | column, return_inverse=True)
        ranks.append(known)
    if len(columns) > 1:
        code = code << 32 | columns[-1]
    code, counts = np.unique(code, return_counts=True)
    found = []
    for known in [*reversed(ranks), None]:
        if len(columns) > 1:
            found.append(code & 0xFFFFFFFF)
            code = code >> 32
        if known is not None:
            code = known[code]
    return np.stack([code, *reversed(found)] if len(columns) > 1 else [code], axis=1), counts


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


class Words:
    """One task's words of a language: their numbers, in order of appearance, and their hashes."""

    def __init__(self, lang: str, filters: list[np.ndarray]):
        self.seed, self.filters = xxhash.xxh64_intdigest(lang), filters
        self.numbers = defaultdict(count().__next__)
        self.hashes, self.good = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.read(b"")

    def read(self, text: bytes) -> np.ndarray:
        """The text's word numbers; 0 stands for the end of a piece."""
        words = (b"\xff " + text.translate(TO_WORDS).replace(BREAK, b" \xff ")).split()
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def hash_new(self) -> None:
        new = islice(self.numbers, len(self.hashes), None)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, self.seed) for w in new), np.uint64)
        good = passes(self.filters[0], hashes) if self.filters else np.ones(len(hashes), bool)
        self.hashes, self.good = np.concatenate((self.hashes, hashes)), np.concatenate((self.good, good))
        self.good[0] = False

    def phrases(self, ids: np.ndarray, filters: list[np.ndarray], longest: int) -> Iterator[np.ndarray]:
        """For each length up to ``longest``, where phrases begin whose parts all pass the filters of their lengths."""
        begins = self.good[ids]
        for k in range(1, longest + 1):
            if k > 1:
                begins = begins[:-1] & begins[1:]
                if k <= len(filters):
                    begins[begins] = passes(filters[k - 1], self.phrase_hashes(ids, np.flatnonzero(begins), k))
            yield np.flatnonzero(begins)

    def phrase_hashes(self, ids: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
        hashes = self.hashes[ids[begins]]
        for i in range(1, length):
            hashes ^= self.hashes[ids[begins + i]] >> np.uint64(i * (64 - HASH_BITS) // (FILTERED_WORDS - 1))
        return hashes


def blocks(batches: Iterator[pa.RecordBatch], filters: list[np.ndarray], most_words: int) -> Iterator[tuple[str, Words, np.ndarray]]:
    """The texts as (language, its words so far, word numbers of about WORDS_AT_ONCE words)."""
    words: dict[str, Words] = {}
    waiting: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            if lang not in words or len(words[lang].numbers) > most_words and not waiting[lang]:
                words[lang], waiting[lang], sizes[lang] = Words(lang, filters), [], 0
            waiting[lang].append(words[lang].read(text.as_py()))
            sizes[lang] += len(waiting[lang][-1])
            if sizes[lang] > WORDS_AT_ONCE:
                words[lang].hash_new()
                yield lang, words[lang], np.concatenate(waiting[lang])
                waiting[lang], sizes[lang] = [], 0
    for lang, ids in waiting.items():
        if ids:
            words[lang].hash_new()
            yield lang, words[lang], np.concatenate(ids)


def _frequent(docs: DataFrame, least: int, filters: list[np.ndarray], most_words: int) -> np.ndarray:
    """Bit filter of the phrases one word longer than ``filters`` cover that may occur ``least`` times in a language.

    The driver gets the filter's non-zero words, 12 MB at most.
    """
    length = len(filters) + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, ids in blocks(batches, filters, most_words):
            *_, begins = words.phrases(ids, filters, length)
            hashes = words.phrase_hashes(ids, begins, length)
            hashes, counts = np.unique(hashes & np.uint64((1 << HASH_BITS) - 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["h", "n"])

    hashes = docs.mapInArrow(scan, "h long, n long").groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.col("h").bitwiseAND(F.lit(FILTER_BITS - 1))
    found = hashes.groupBy(F.shiftright(place, 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(h & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS >> 6, np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _run(lang: str, words: Words, phrases: Iterator[tuple[bytes, int]], max_words: int) -> Iterator[pa.RecordBatch]:
    """A sorted run as rows of lang, phrase text and count."""
    texts = pa.array([None, *islice(words.numbers, 1, None)], pa.binary())
    while part := list(islice(phrases, 1 << 16)):
        ids = np.frombuffer(b"".join(key.ljust(4 * max_words, b"\0") for key, _ in part), ">u4").reshape(-1, max_words)
        columns = [texts.take(pa.array(ids[:, i].astype(np.int64))) for i in range(max_words)]
        joined = pc.binary_join_element_wise(*columns, b" ", null_handling="skip")
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part)), joined.cast(pa.string()), pa.array([n for _, n in part])],
                                         ["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, least: int = 100, max_words: int = MAX_WORDS, limit: int = 1 << 20) -> DataFrame:
    """Phrases of 1 to ``max_words`` words with at least ``least`` occurrences in a language: lang, phrase, n.

    The empty phrase stands for all words of the language.  Texts are
    lower-cased (A-Z) and end phrases at punctuation and line ends; overlapping
    occurrences count.  Null texts have no words, null languages are ``und``.
    A task holds about ``limit`` phrases at once.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_of().alias("text"))
    filters: list[np.ndarray] = []
    while len(filters) < min(max_words, FILTERED_WORDS):
        filters = [*filters, _frequent(docs, least, filters, limit)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, tuple[Words, HatTrie]] = {}
        for lang, words, ids in blocks(batches, filters, limit):
            if lang in tries and tries[lang][0] is not words:  # the numbers have begun anew
                before, trie = tries.pop(lang)
                yield from _run(lang, before, trie.spill(), max_words)
            trie = tries.setdefault(lang, (words, HatTrie()))[1]
            for k, begins in enumerate(words.phrases(ids, filters, max_words), 1):
                if len(begins):
                    trie.add(*distinct_rows([ids[begins + i] for i in range(k)]))
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([""]), pa.array([int((ids > 0).sum())])], ["lang", "phrase", "n"])
            if sum(t.size for _, t in tries.values()) > limit:
                for other, (own, t) in tries.items():
                    yield from _run(other, own, t.spill(limit // (2 * len(tries))), max_words)
        for lang, (words, trie) in tries.items():
            yield from _run(lang, words, trie.spill(), max_words)

    # A phrase leaves a task once, so tasks that read several splits write shorter runs.
    parts = docs.coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism)
    runs = written(parts.mapInArrow(scan, "lang string, phrase string, n long"), "phrase-runs")
    merged = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return written(merged.where((F.col("n") >= least) | (F.col("phrase") == "")), "frequent-phrases")


def _score(a: str, n: str, left: str, right: str) -> Column:
    """floor(1000 a n / (left right)), in decimal arithmetic of 38 digits."""
    wide = "cast({} as decimal(38,0))".format
    return F.expr(f"cast(({wide(a)} * 1000 * {wide(n)}) div ({wide(left)} * {wide(right)}) as bigint)")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, max_words: int = MAX_WORDS, limit: int = 1 << 20) -> DataFrame:
    """Each language's ``top`` phrases of 2 or more words by how far they exceed chance.

    A phrase is cut in two where the parts explain it best; its score is 1000
    times its count a, times the language's words n, over the product of the
    parts' counts l and r, rounded down.  Phrases that always occur within one
    longer frequent phrase are left out.  Returns lang, rank, phrase, a, l, r,
    n and score; ties rank by count, then by phrase.  Other columns of ``docs``
    are ignored, and an empty table gives an empty result.
    """
    counts = phrase_counts(docs, least, max_words, limit)
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    candidates = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("w")).where(F.size("w") > 1)
    inner = candidates.where(F.size("w") > 2).select("lang", "a", F.explode(F.array(
        F.array_join(F.expr("slice(w, 1, size(w) - 1)"), " "), F.array_join(F.expr("slice(w, 2, size(w) - 1)"), " "))).alias("phrase"))
    longest = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    alone = candidates.join(longest, ["lang", "phrase"], "left").where("within IS NULL OR within < a").drop("within")

    cuts = alone.select("lang", "phrase", "a", "w", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.expr("slice(w, 1, k)"), " ").alias("head"),
        F.array_join(F.expr("slice(w, k + 1, size(w) - k)"), " ").alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang").withColumn(
        "score", _score("a", "total", "l", "r"))
    best = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
