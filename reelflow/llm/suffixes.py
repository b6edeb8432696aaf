"""Removal of long byte strings that occurred earlier in the corpus, by suffix order.

Every string of ``length`` bytes contains an anchor, a position chosen by its
content alone, so equal strings meet at equal anchors.  Of each anchor's
surroundings one copy is kept; those that differ are cut from the texts and
their suffixes sorted, which brings equal strings together.  Suffixes are
grouped by their longest Lyndon prefix; each ends at the next smaller suffix,
so one sweep emits every group in order, without recursion or renaming.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from reelflow.llm.tables import text_of, written

LENGTH = 100
BLOCK = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def _sliding(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """``best`` of every ``width`` neighbours, by doubling."""
    size = 1
    while size * 2 <= width:
        values, size = best(values[:-size], values[size:]), size * 2
    rest = width - size
    return best(values[:-rest], values[rest:]) if rest else values


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring bytes."""
    hashes, size = (data.astype(np.uint64) + np.uint64(1)) * MIX, 1
    while size < width:
        step = min(size, width - size)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(31))) * MIX + (hashes[step:] >> np.uint64(7)) * np.uint64(2 * size + 1)
        size += step
    return hashes ^ (hashes >> np.uint64(32))


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of anchors: each string of ``length`` bytes contains that of its lowest hash."""
    width = anchor_width(length)
    window, places, found = length - width + 1, [], []
    for at in range(0, max(len(data) - length + 1, 0), BLOCK):
        hashes = _hashes(np.frombuffer(data[at:at + BLOCK + length - 1], np.uint8), width)
        lowest = np.pad(_sliding(hashes, window, np.minimum), window - 1)
        here = np.flatnonzero(_sliding(lowest, window, np.maximum) == hashes)
        places.append(here + at)
        found.append(hashes[here])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(found)[first]


def anchor_width(length: int) -> int:
    return max(1, length // 2)


def suffix_order(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of all texts in byte order, as their texts and starts; the end of a text sorts before any byte."""
    base, total = [], 0
    for text in texts:
        base.append(total)
        total += len(text) + 1
    prefix: list[bytes] = []  # longest Lyndon prefix of each suffix
    child, sibling = [-1] * total, [-1] * total  # suffixes that end their prefix where this one starts
    for text, first in zip(texts, base):
        words, after = [b""] * (len(text) + 1), [0] * len(text)
        for i in range(len(text) - 1, -1, -1):
            word, j = text[i:i + 1], i + 1
            while word < words[j]:  # never at the end, whose word is empty
                j = after[j]
                word = text[i:j]
            words[i], after[i] = word, j
            sibling[first + i], child[first + j] = child[first + j], first + i
        prefix += words
    sizes, place, slot = Counter(prefix), len(texts), {}
    del sizes[b""]
    for word in sorted(sizes):
        slot[word] = place
        place += sizes[word]
    order = [first + len(text) for text, first in zip(texts, base)] + [0] * (total - len(texts))
    for smaller in order:  # filled ahead of this sweep: a suffix comes after the one that follows its prefix
        at = child[smaller]
        while at >= 0:
            order[slot[prefix[at]]] = at
            slot[prefix[at]] += 1
            at = sibling[at]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    numbers = np.array(order[len(texts):], np.int64)
    return owner[numbers], numbers - np.array(base)[owner[numbers]]


def repeats(places: list[tuple[int, int]], texts: list[bytes], length: int = LENGTH) -> list[tuple[int, int, int]]:
    """Strings of ``length`` bytes in ``texts`` that also start earlier in another place, as (doc, start, end).

    ``places`` gives each text's document and position there.
    """
    found: dict[int, list[int]] = {}
    text_of_suffix, starts = suffix_order(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    long = sizes[text_of_suffix] - starts >= length
    before, first = None, None
    for t, start in zip(text_of_suffix[long].tolist(), starts[long].tolist()):
        string = texts[t][start:start + length]
        this = (places[t][0], places[t][1] + start, t)
        if string != before:
            before, first = string, this
            continue
        if this[:2] < first[:2]:
            this, first = first, this
        if this[:2] != first[:2]:
            found.setdefault(this[2], []).append(this[1])
    return [(places[t][0], a, b) for t, at in found.items() for a, b in _runs(sorted(at), length)]


def candidates(texts: list[bytes], anchor_at: list[int], length: int = LENGTH) -> list[int]:
    """Numbers of the texts around one anchor that may share a string of ``length`` bytes through it with another.

    Such a string reaches some way to the left of the anchor and the rest to the
    right.  The four parts that it must hold, one for each quarter of the ways,
    are compared; a text of which no part occurs again is left out.
    """
    width = anchor_width(length)
    reach = length - width
    ways = [q * (reach + 1) // 4 for q in range(5)]
    parts = [{(q, text[max(at - ways[q], 0):at + width + reach - ways[q + 1] + 1]) for q in range(4)} if at >= 0 else None
             for text, at in zip(texts, anchor_at)]
    if None in parts:
        return list(range(len(texts)))
    times = Counter(p for found in parts for p in found)
    return [i for i, found in enumerate(parts) if any(times[p] > 1 for p in found)]


def _runs(starts: list[int], length: int) -> Iterator[tuple[int, int]]:
    """Spans covered by strings at the sorted ``starts``."""
    begin = end = None
    for at in starts:
        if begin is None or at > end:
            if begin is not None:
                yield begin, end
            begin = at
        end = at + length
    if begin is not None:
        yield begin, end


SPANS = "key long, doc_id long, start long, end long"
ROWS = "key long, around long, doc_id long, place long, again boolean"
#: Rows that a task compares among themselves before they are exchanged.
CHUNK = 1 << 19


def _table(columns: list, names: str = SPANS) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [n.split()[0] for n in names.split(", ")])


def _combined(found: Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows of documents (id, keys, surroundings, rising places); those that repeat an earlier row of the task are marked.

    Only the others have to meet the rows of other tasks, so bytes that a large
    share of all documents hold send one row per task to the task of their key.
    """
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        held.sort(key=lambda rows: rows[0])
        doc = np.repeat([rows[0] for rows in held], [len(rows[1]) for rows in held])
        key, around, place = (np.concatenate([rows[i] for rows in held]) for i in (1, 2, 3))
        _, first, group = np.unique(key * MIX ^ around, return_index=True, return_inverse=True)
        head = first[group]
        again = head != np.arange(len(doc))
        kept = ~(again & (doc == doc[head]) & (place == place[head]))  # anchors with one hash and the same surroundings
        return _table([key[kept].view(np.int64), around[kept].view(np.int64), doc[kept], place[kept], again[kept]], ROWS)

    for rows in found:
        held.append(rows)
        size += len(rows[1])
        if size > CHUNK:
            yield flush()
            held, size = [], 0
    if size:
        yield flush()


def _surroundings(docs: DataFrame, length: int) -> DataFrame:
    """Per anchor: its hash, a hash of the bytes around it that strings through it cover, and their place."""
    reach = length - anchor_width(length)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                data = text.as_py()
                at, hashes = anchors(data, length)
                start, end = np.maximum(at - reach, 0), np.minimum(at + length, len(data))
                around = np.fromiter((xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(start.tolist(), end.tolist())),
                                     np.uint64, len(at))
                yield doc, hashes, around, start << 16 | end - start

    return docs.mapInArrow(lambda batches: _combined(rows(batches)), ROWS)


def _strings(docs: DataFrame, length: int) -> DataFrame:
    """Every string of ``length`` bytes inside the spans of (doc_id, text, spans), as the two halves of its hash."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc, text, spans in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2)):
                data = text.as_py()
                starts = sorted({at for s in spans.as_py() for at in range(s["start"], s["end"] - length + 1)})
                halves = np.frombuffer(b"".join(xxhash.xxh3_128_digest(data[at:at + length]) for at in starts), np.uint64)
                yield doc, halves[::2], halves[1::2], np.array(starts, np.int64) << 16 | length

    return docs.mapInArrow(lambda batches: _combined(rows(batches)), ROWS)


def _compared(rows: DataFrame) -> DataFrame:
    """Repeats among ``rows`` (key null), and the first of surroundings that differ at one key."""
    dealt = F.when(F.col("again"), F.xxhash64("doc_id", "place")).otherwise(F.col("key"))
    return rows.repartition(dealt).sortWithinPartitions("key", "around", "doc_id", "place").mapInArrow(_compare, SPANS)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, pending = None, None
    for batch in batches:
        marked = batch.column(4).to_numpy(zero_copy_only=False)
        rows = np.stack([c.to_numpy() for c in batch.columns[:4]])
        known, rows = rows[:, marked], rows[:, ~marked]
        wanted = []
        if rows.shape[1]:
            shifted = np.column_stack([rows[:, 0] if last is None else last, rows[:, :-1]])
            same_key = rows[0] == shifted[0]
            same_key[0] &= last is not None
            again = same_key & (rows[1] == shifted[1])
            other = same_key & ~again
            heads, number = np.flatnonzero(~same_key), np.cumsum(~same_key)
            several = np.unique(number[other])
            wanted = [rows[:, other], rows[:, heads[several[several > 0] - 1]]]
            if len(several) and several[0] == 0 and pending is not None:
                wanted.append(pending)
                pending = None
            if len(heads):
                pending = None if len(several) and several[-1] == len(heads) else rows[:, heads[-1:]]
            last = rows[:, -1]
            known = np.concatenate([known, rows[:, again]], axis=1)
        out = np.concatenate([known, *wanted], axis=1)
        start = out[3] >> 16
        key = pa.array(out[0], mask=np.arange(out.shape[1]) < known.shape[1])
        yield _table([key, out[2], start, start + (out[3] & 0xFFFF)])


PARTS = "key long, doc_id long, start long, anchor_at long, part binary"


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """The bytes of each span of (doc_id, text, spans), and where in them the anchor is (-1: unknown)."""
    reach = length - anchor_width(length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, spans in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2)):
                data, rows = text.as_py(), []
                for s in spans.as_py():
                    start, end = s["start"], s["end"]
                    anchor_at = reach if start else end - length if end < len(data) else -1
                    rows.append((s["key"], doc, start, anchor_at, data[start:end]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i == 4 else pa.int64()) for i, c in enumerate(zip(*rows))],
                    [n.split()[0] for n in PARTS.split(", ")])

    return docs.mapInArrow(cut, PARTS)


def repeated_spans(docs: DataFrame, length: int = LENGTH, most_sorted: int = 2000) -> DataFrame:
    """Spans (doc_id, start, end) in bytes that cover every string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Spans may overlap.  ``doc_id`` must identify a document; rows without one are left out.
    An anchor's suffixes are sorted in one task's memory; where it has more than
    ``most_sorted`` different surroundings, their strings are compared by hash instead.
    """
    if not 2 <= length < 1 << 15:
        raise ValueError("length must be between 2 and 32767")
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    found = written(_compared(_surroundings(docs, length)), "repeated-surroundings")
    differing = found.where("key IS NOT NULL")
    frequent = written(differing.groupBy("key").count().where(F.col("count") > most_sorted).select("key"), "frequent-anchors")

    def with_spans(spans: DataFrame) -> DataFrame:
        return docs.join(spans.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "end")).alias("spans")), "doc_id")

    parts = _cut(with_spans(differing.join(frequent, "key", "left_anti")), length)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def finish() -> Iterator[pa.RecordBatch]:
            chosen = candidates([r[3] for r in rows], [r[2] for r in rows], length) if len(rows) > 1 else []
            if chosen:
                found = repeats([rows[i][:2] for i in chosen], [rows[i][3] for i in chosen], length)
                if found:
                    yield _table([list(c) for c in zip(*found)], "doc_id long, start long, end long")

        for batch in batches:
            for k, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if k != key:
                    yield from finish()
                    key, rows = k, []
                rows.append(row)
        yield from finish()

    repeated = found.where("key IS NULL").select("doc_id", "start", "end").unionByName(
        parts.repartition("key").sortWithinPartitions("key").mapInArrow(search, "doc_id long, start long, end long"))
    if frequent.isEmpty():
        return repeated
    strings = _compared(_strings(with_spans(differing.join(frequent, "key", "left_semi")), length))
    return repeated.unionByName(strings.where("key IS NULL").select("doc_id", "start", "end"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, most_sorted: int = 2000) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and the kept bytes.

    Null texts are empty; texts shorter than ``length`` and rows without an id stay whole.
    """
    spans = written(repeated_spans(docs, length, most_sorted).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")).withColumnRenamed("doc_id", "span_id"), "repeated-spans")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")).join(
        spans, F.col("doc_id") == F.col("span_id"), "left").select("doc_id", "text", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                data, kept, at, runs = text.as_py(), [], 0, 0
                for s in spans.as_py() or []:
                    if s["start"] > at or not runs:
                        kept.append(data[at:s["start"]])
                        runs += 1
                    at = max(at, s["end"])
                kept.append(data[at:])
                kept = b"".join(kept)
                out.append((len(data), len(data) - len(kept), runs, kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([o[i] for o in out], pa.int64()) for i in range(3)),
                 pa.array([o[3] for o in out], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
