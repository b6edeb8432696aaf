import numpy as np
import xxhash
from pyspark.sql import functions as F

from reelflow.llm.components import connected_components
from reelflow.llm.simhash import fingerprint, linked, near_duplicates, posting_positions
from tests.llm.helpers import DOCS, documents, prose

from itertools import combinations
import re


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    n = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(rows):
    prints = {i: slow_fingerprint(t) for i, t in rows}
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (f"{p:016x}", find(i)) for i, p in prints.items()}


def test_every_four_positions_hold_a_posting():
    triples = [set(t) for t in posting_positions()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_components_match_all_pairs(spark):
    base = prose(1, 400)
    words = base.split()
    texts = [base, base.upper(), None, "", " \t\n", "one", "One", "É é", "é É", "a b c", prose(2, 30000)]
    for i in range(60):  # near copies, each some words off
        changed = list(words)
        for j in range(i % 6):
            changed[(37 * i + 11 * j) % len(words)] = f"x{i}"
        texts.append(" ".join(changed))
    texts += [prose(100 + i, 5 + i) for i in range(60)] + [prose(3, 8)] * 40
    docs = documents(spark, texts).withColumn("component_id", F.lit("clash")).withColumn("print", F.lit(1))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == slow_components(list(enumerate(texts)))
    assert len({c for _, c in found.values()}) < len(texts)


def test_chain_of_fingerprints_is_one_component():
    rng = np.random.default_rng(5)
    chain = [int(rng.integers(1 << 62))]
    for i in range(15):
        chain.append(chain[-1] ^ (0xF << (4 * i)))  # neighbours differ in 4 bits, others in more
    groups = linked(np.array(chain, np.uint64), 4)
    assert [len(m) for m, _ in groups] == [15]


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e", None, None, None), (7, "a b c d e", None, None, None),
                                  (7, "a b c d e", None, None, None), (None, "other words", None, None, None)], DOCS)
    rows = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect())
    assert rows == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_random_graph(spark):
    rng = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in rng.integers(-60, 60, (70, 2))] + [(i, i + 1) for i in range(100, 160)]
    root = {n: n for p in pairs for n in p}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {n: find(n) for n in root if find(n) != n}
