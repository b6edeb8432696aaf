"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint has eight bytes.  Two fingerprints that differ in at most four
bits agree in at least four byte positions, so they meet in a posting list of
an inverted index over positional bytes.  Lists are keyed by three positions at
once, which keeps them short: the 20 chosen triples include one from any four
positions.  Within a list, equal positional bytes are tallied per pair, pairs
below the guaranteed minimum are discarded and the others verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from reelflow.llm.components import connected_components
from reelflow.llm.tables import text_of, written

SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(data: bytes, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text: per bit, whether over half of its word shingles' hashes set it."""
    words = data.lower().split()  # on bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED)
                              for a, b in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """One row per document: doc_id and its fingerprint as a signed 64-bit number."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "print"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")).mapInArrow(
        scan, "doc_id long, print long")


def posting_positions() -> list[tuple[int, int, int]]:
    """Twenty triples of byte positions of which any four positions contain at least one.

    The positions form three circular groups; a triple is taken if it lies in
    one group, or has two positions in a group and one in the next.
    """
    group = [0, 0, 0, 1, 1, 1, 2, 2]
    taken = []
    for triple in combinations(range(8), 3):
        g = [group[p] for p in triple]
        if len(set(g)) == 1 or any(g.count(x) == 2 and g.count((x + 1) % 3) == 1 for x in range(3)):
            taken.append(triple)
    return taken


def _posting(slot: int, positions: tuple[int, ...]) -> Column:
    """A list's key: its number among the triples, then the bytes at its positions."""
    key = F.lit(slot).cast("long")
    for p in positions:
        byte = F.shiftrightunsigned(F.col("print"), 8 * p).bitwiseAND(F.lit(255))
        key = F.shiftleft(key, 8).bitwiseOR(byte)
    return key


def linked(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, int]]:
    """Groups of linked fingerprints in one posting list, each as (members, first member).

    Found members are searched for further links against what is still unlinked
    only, so a dense list costs little more than its length and yields no pairs.
    """
    least_equal_bytes = 8 - max_bits
    groups, left = [], prints
    while len(left) > 1:
        first, left = left[0], left[1:]
        frontier, members = np.array([first]), []
        while len(frontier) and len(left):
            step = max(1, (1 << 20) // len(left))
            now, frontier = frontier[:step], frontier[step:]
            differ = now[:, None] ^ left[None, :]
            equal = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(axis=2)
            near = ((equal >= least_equal_bytes) & (np.bitwise_count(differ) <= max_bits)).any(axis=0)
            members.append(left[near])
            frontier = np.concatenate((frontier, left[near]))
            left = left[~near]
        if sum(map(len, members)):
            groups.append((np.concatenate(members), first))
    return groups


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits, directly or by steps.

    ``max_bits`` may be 0 to 4; more would leave fewer than four equal bytes.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be between 0 and 4")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def lists(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            bounds = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
            a, b = [], []
            for start, end in zip(bounds[:-1][np.diff(bounds) > 1], bounds[1:][np.diff(bounds) > 1]):
                for members, first in linked(values[start:end], max_bits):
                    a.append(members)
                    b.append(np.full(len(members), first))
            none = np.empty(0, np.uint64)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate((none, *x)).view(np.int64)) for x in (a, b)],
                                              ["a", "b"])

        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            values = np.concatenate((values, batch.column(1).to_numpy().view(np.uint64)))
            if len(keys):
                whole = np.searchsorted(keys, keys[-1])  # the last list may go on in the next batch
                yield lists(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        yield lists(keys, values)

    keys = F.array(*(_posting(i, p) for i, p in enumerate(posting_positions())))
    postings = prints.select(F.explode(keys).alias("posting"), "print")
    return postings.repartition("posting").sortWithinPartitions("posting").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, its fingerprint in hex, and the smallest doc_id reachable by links.

    Texts without words (null, empty, white space) have fingerprint zero and
    link like any other.  Equal fingerprints are one node, so copies are never
    paired.  A document without an id gets its component's smallest id, or null
    if no member has one.
    """
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    nodes = written(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(links(nodes, max_bits))
    placed = nodes.join(roots, nodes["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    placed = written(placed, "placed-fingerprints")
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = written(placed.join(smallest, "root").select("print", "component_id"), "fingerprint-components")
    return rows.join(component, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
