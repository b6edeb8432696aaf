import random
import re
from itertools import combinations

import numpy as np
import pytest

from reelflow.llm.jaccard_join import TokenGroupMatrix, jaccard_components, parity_bits
from tests.llm.helpers import DOCS, documents, prose


def slow_components(texts, percent=90):
    """Components from all pairs of shingle sets."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        k = min(3, len(words))
        sets.append({tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def made_up_texts():
    rng = random.Random(8)
    texts = [None, "", " \n\t", "one", "One", "a b", "a b c", "É é", "é é", prose(1, 20000), prose(1, 20000) + " more"]
    for family in range(12):
        words = prose(50 + family, rng.choice([12, 30, 60, 130, 500])).split()
        for _ in range(25):
            changed = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                changed[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
            texts.append(" ".join(changed))
    line = "this line is common to very many of the documents here and means nothing"
    texts += [f"{prose(300 + i, 4 + i % 9)} {line}" for i in range(150)] + [line] * 30
    return texts


def components(found):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}


@pytest.mark.parametrize("block_tokens", [1 << 21, 2000])
def test_components_match_all_pairs(spark, monkeypatch, block_tokens):
    monkeypatch.setattr("reelflow.llm.jaccard_join.BLOCK_TOKENS", block_tokens)
    texts = made_up_texts()
    docs = documents(spark, texts).selectExpr("*", "'clash' AS key", "1 AS row", "2 AS tokens")
    expected = slow_components(texts)
    assert components(jaccard_components(docs)) == expected
    sizes = [c for _, c in expected.values()]
    assert 50 < len(set(sizes)) < len(texts) - 100


def test_null_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e", None, None, None), (7, "a b c d e", None, None, None), (None, None, None, None, None),
                                  (7, "a b c d e", None, None, None), (None, "other words", None, None, None)], DOCS)
    rows = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in jaccard_components(docs).collect())
    assert rows == [(0, 0, 0), (0, 1, 0), (0, 3, 7), (7, 3, 7), (7, 3, 7)]
    assert jaccard_components(docs.limit(0)).count() == 0


def test_parity_bits_never_differ_in_more_places_than_the_sets():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a = rng.integers(0, 1 << 63, 200).astype(np.uint64)
        b = np.concatenate((a[rng.integers(0, 60):], rng.integers(0, 1 << 63, rng.integers(0, 40)).astype(np.uint64)))
        x, y = (np.unpackbits(np.frombuffer(parity_bits(t), np.uint8)).reshape(-1, 128).sum(axis=0) % 2 for t in (a, b))
        assert (x != y).sum() <= len(set(a.tolist()) ^ set(b.tolist()))


def test_matrix_finds_exactly_the_similar_sets():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 63, (6, 100)).astype(np.uint64)
    sets = [np.unique(np.concatenate((base[i % 6][rng.random(100) < 0.96], rng.integers(0, 1 << 63, 2).astype(np.uint64)))) for i in range(150)]
    matrix = TokenGroupMatrix(sets)
    for query in sets[:40]:
        expected = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(s, query)) >= 90 * len(np.union1d(s, query))]
        assert sorted(matrix.similar(query, 90).tolist()) == expected
