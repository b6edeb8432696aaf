"""Documents linked by the Jaccard similarity of their word shingles, through a token-group matrix.

1. Every text becomes a set of shingle hashes; equal sets are one node.
2. Similar sets are gathered into groups.  Sets that are similar enough share
   one of their rarest shingles, so only sets in the same list of such a
   shingle can be.  Within a list, parity bitmaps bound how similar two sets
   are; chains of sets that may be similar form a group, and no link crosses
   groups.
3. A group's members are compared through a matrix of the token unions of small
   subgroups: a query's overlap with a union bounds its overlap with every
   member, and only subgroups that reach the required overlap are opened and
   compared exactly.  Large groups are dealt out to several tasks in blocks.

Shingles are ordered by a count in a table of fixed size, which is exact enough
to tell common from rare ones; any order gives the same links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from reelflow.llm.components import connected_components
from reelflow.llm.tables import text_of, written

COUNTER_BITS = 20
COUNTERS_PER_ROW = 1 << 16
BLOCK_TOKENS = 1 << 21
SUBGROUP = 32
#: Grouped documents up to this many bytes are sent to the tasks that hold the sets; more are joined by a shuffle.
BROADCAST_BYTES = 64 << 20
SETS_AT_ONCE = 500


def shingle_set(text: bytes, shingle_words: int = 3) -> np.ndarray:
    """Sorted distinct hashes of a UTF-8 text's word shingles; fewer words count as one shingle."""
    words = text.lower().split()  # on bytes: only A-Z change, only ASCII white space splits
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:len(words) - k] + 1)).tolist()
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(starts, ends[k - 1:].tolist())),
                                 np.uint64, len(starts)))


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough that copies of their sets take little memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, SETS_AT_ONCE):
            yield batch.slice(at, SETS_AT_ONCE)


def _sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """row, doc_id, n, key and key2 (a 128-bit hash of the set), and the set itself."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            sets = [shingle_set(t.as_py(), shingle_words).tobytes() for t in batch.column(2).cast(pa.binary())]
            keys = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) // 8 for s in sets], pa.int64()), pa.array(keys[:, 0]),
                 pa.array(keys[:, 1]), pa.array(sets, pa.binary())], ["row", "doc_id", "n", "key", "key2", "tokens"])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return written(rows.mapInArrow(scan, "row long, doc_id long, n long, key long, key2 long, tokens binary"), "shingle-sets")


def _tokens(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s.as_buffer(), np.uint64) for s in column]


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many sets hold shingles of each of 2^20 hash classes: 4 MB, whatever the input."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in _few(batches):
            tokens = np.concatenate([np.empty(0, np.uint64), *_tokens(batch.column(0))])
            total += np.bincount((tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        parts = total.reshape(-1, COUNTERS_PER_ROW)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"])

    form = "part int, counts binary"
    found = sets.select("tokens").mapInArrow(count, form).repartition("part").mapInArrow(add, form).toArrow().sort_by("part")
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), np.int64)
    return (counts if len(counts) else np.zeros(1 << COUNTER_BITS, np.int64)).astype(np.uint32)


def _rarest(sets: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """Each set's rarest shingles, so many that similar sets have one in common: (token, key)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            found, sizes = [np.empty(0, np.uint64)], []
            for tokens in _tokens(batch.column(1)):
                n = len(tokens) - -(-len(tokens) * percent // 100) + 1 if len(tokens) else 0
                found.append(tokens[np.argsort(counts[tokens >> np.uint64(64 - COUNTER_BITS)], kind="stable")[:n]])
                sizes.append(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)),
                                              pa.array(np.repeat(batch.column(0).to_numpy(), sizes))], ["token", "key"])
    return sets.select("key", "tokens").mapInArrow(scan, "token long, key long")


def parity_bits(tokens: np.ndarray) -> bytes:
    """Whether each hash class holds an odd number of the tokens; half as many classes as tokens, or up to as many."""
    size = max(64, 1 << (len(tokens).bit_length() - 1))
    odd = np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _bitmaps(sets: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(map(parity_bits, _tokens(batch.column(2)))), pa.binary())],
                                             ["key", "n", "bits"])
    return sets.where("n > 0").select("key", "n", "tokens").mapInArrow(scan, "key long, n long, bits binary").dropDuplicates(["key"])


def chains(sizes: np.ndarray, bits: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Members joined by chains of pairs that may be similar, as (members, first member).

    Sets that differ in d tokens have bitmaps that differ in d places at most.
    """
    left = np.arange(len(sizes))
    while len(left) > 1:
        first, left = left[0], left[1:]
        frontier, members = np.array([first]), []
        while len(frontier) and len(left):
            step = max(1, (1 << 20) // (len(left) * bits.shape[1]))
            now, frontier = frontier[:step], frontier[step:]
            differ = np.bitwise_count(bits[now][:, None] ^ bits[left][None]).sum(axis=2, dtype=np.int64)
            near = (differ * (100 + percent) <= (sizes[now][:, None] + sizes[left][None]) * (100 - percent)).any(axis=0)
            members.append(left[near])
            frontier = np.concatenate((frontier, left[near]))
            left = left[~near]
        if sum(map(len, members)):
            yield np.concatenate(members), int(first)


def _chained(keys: np.ndarray, sizes: np.ndarray, bits: list[bytes], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of one shingle's list; bitmaps of two neighbouring lengths are compared at the shorter one."""
    lengths = np.fromiter(map(len, bits), np.int64)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        if len(at) > 1:
            folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(bits[i], np.uint64).reshape(-1, length // 8), axis=0) for i in at])
            for members, first in chains(sizes[at], folded, percent):
                yield keys[at[members]], np.full(len(members), keys[at[first]])


def _by_run(batches: Iterator[pa.RecordBatch], columns: int, work: Callable) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to each run of rows that agree in their first columns; it yields arrays of links."""
    def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = list(work(pa.Table.from_batches(rows).combine_chunks()))
        none = np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate((none, *(f[i] for f in found)))) for i in (0, 1)], ["a", "b"])

    waiting, last = [], None
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(columns)], axis=1)
        bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for a, b in zip(bounds[:-1], bounds[1:]):
            if a == b:
                continue
            if waiting and (keys[a] != last).any():
                if sum(r.num_rows for r in waiting) > 1:
                    yield links(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
            last = keys[a]
    if sum(r.num_rows for r in waiting) > 1:
        yield links(waiting)


class TokenGroupMatrix:
    """Sets in subgroups of similar ones, and which tokens each subgroup's union holds."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = np.array(sorted(range(len(sets)), key=lambda i: sets[i][0]))  # sets with the same least hash are often similar
        self.sizes = np.array([len(sets[i]) for i in self.order])
        self.tokens, self.codes = np.unique(np.concatenate([sets[i] for i in self.order]), return_inverse=True)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))
        self.unions = np.zeros((-(-len(sets) // SUBGROUP), len(self.tokens)), bool)
        self.unions[np.repeat(np.arange(len(sets)) // SUBGROUP, self.sizes), self.codes] = True
        self.held = np.zeros(len(self.tokens), bool)

    def similar(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the sets with at least ``percent`` Jaccard similarity to ``query``."""
        at = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        at = at[self.tokens[at] == query]
        open_groups = np.flatnonzero(self.unions[:, at].sum(axis=1) * 100 >= len(query) * percent)
        self.held[at] = True
        found = []
        for g in open_groups.tolist():
            a, b = g * SUBGROUP, min((g + 1) * SUBGROUP, len(self.order))
            common = np.add.reduceat(self.held[self.codes[self.starts[a]:self.starts[b]]], self.starts[a:b] - self.starts[a], dtype=np.int64)
            similar = common * 100 >= (self.sizes[a:b] + len(query) - common) * percent
            found.append(self.order[a:b][similar])
        self.held[at] = False
        return np.concatenate([np.empty(0, np.int64), *found])


def _linked(rows: np.ndarray, queries: np.ndarray, members: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between ``queries`` and ``members``, less those that earlier links already imply."""
    if not len(queries) or not len(members):
        return
    matrix = TokenGroupMatrix([sets[i] for i in members])
    part = np.arange(len(rows))
    for q in queries.tolist():
        found = members[matrix.similar(sets[q], percent)]
        parts, first = np.unique(part[found], return_index=True)
        new = parts != part[q]
        if new.any():
            yield rows[found[first[new]]], np.full(int(new.sum()), rows[q])
            part[np.isin(part, parts)] = part[q]


def _links(sets: DataFrame, classes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between rows of ``sets`` that connect all similar sets, directly or by steps."""
    grouped = written(classes.join(groups, "key").select("row", "n", "root"), "grouped-sets")
    blocks = grouped.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_TOKENS).alias("blocks"))
    placed = written(grouped.join(blocks, "root").select("row", "root", "blocks", F.pmod(F.xxhash64("row"), "blocks").alias("block")), "set-blocks")
    small = placed.count() * 32 <= BROADCAST_BYTES
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    rows = sets.select("row", "tokens").join(F.broadcast(placed) if small else placed, "row").select(
        "root", F.explode(meets).alias("pair"), "block", "row", "tokens").select("root", "pair.i", "pair.j", "block", "row", "tokens")

    def compare(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        i, j, block, row = (table.column(c).to_numpy() for c in range(1, 5))
        yield from _linked(row, np.flatnonzero(block == i), np.flatnonzero(block == j), _tokens(table.column(5)), percent)

    return rows.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j").mapInArrow(
        lambda batches: _by_run(batches, 3, compare), "a long, b long")


def jaccard_components(docs: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Documents link if their distinct word shingles have at least ``percent``
    Jaccard similarity (50 to 100).  Null and empty texts have no shingles and
    link with nothing.  A document without an id gets its component's smallest
    id, or null if no member has one; repeated rows give repeated results.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be between 50 and 100")
    sets = _sets(docs, shingle_words)
    classes = written(sets.where("n > 0").groupBy("key", "key2").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("first_id"), F.min("n").alias("n")), "distinct-sets")
    rarest = written(_rarest(sets, shingle_counts(sets), percent), "rare-shingles")
    shared = rarest.groupBy("token").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high").select("token")
    lists = written(rarest.join(shared, "token").distinct(), "shared-shingles").join(_bitmaps(sets), "key")

    def chain(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield from _chained(table.column(1).to_numpy(), table.column(2).to_numpy(), table.column(3).to_pylist(), percent)

    similar = lists.select("token", "key", "n", "bits").repartition("token").sortWithinPartitions("token").mapInArrow(
        lambda batches: _by_run(batches, 1, chain), "a long, b long")
    found = connected_components(similar)
    groups = found.select(F.col("node").alias("key"), "root").unionByName(found.select(F.col("root").alias("key"), "root").distinct())

    roots = connected_components(_links(sets, classes, written(groups, "set-groups"), percent))
    placed = classes.join(roots, classes["row"] == roots["node"], "left").select(
        "key", "key2", "first_id", F.coalesce("root", "row").alias("root"))
    placed = written(placed, "placed-sets")
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = written(placed.join(smallest, "root").select("key", "key2", "component_id"), "set-components")
    return sets.select("doc_id", "n", "key", "key2").join(component, ["key", "key2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
