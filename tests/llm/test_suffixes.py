import random

import pytest
from pyspark.sql import functions as F

from reelflow.llm.suffixes import anchors, remove_repeats, suffix_order
from tests.llm.helpers import DOCS, documents, prose


def expected(texts, length):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            string = data[at:at + length]
            if string in seen:
                gone[at:at + length] = b"\x01" * length
            seen.add(string)
        runs = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        out[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_suffix_order_is_sorted_order():
    rng = random.Random(4)
    for _ in range(60):
        texts = [bytes(rng.choice(b"ab\x00") for _ in range(rng.randrange(30))) for _ in range(rng.randrange(1, 5))]
        owners, starts = suffix_order(texts)
        found = [texts[t][s:] for t, s in zip(owners, starts)]
        assert found == sorted(t[s:] for t in texts for s in range(len(t)))


def test_equal_strings_share_an_anchor():
    part = prose(1, 30).encode()[:100]
    data = prose(2, 50).encode() + part + prose(3, 50).encode() + part + b"end"
    places, hashes = anchors(data)
    shared = [{int(h) for p, h in zip(places, hashes) if at <= p <= at + 50} for at in (data.find(part), data.rfind(part))]
    assert shared[0] & shared[1]


@pytest.mark.parametrize("length, most_sorted", [(8, 2000), (100, 2000), (8, 3), (100, 3), (100, 0)])
def test_removal_matches_a_search_of_every_string(spark, length, most_sorted):
    rng, passage = random.Random(length), prose(7, 60)
    texts = [passage, prose(8, 20) + passage + prose(9, 20), None, "", "In. " * 200, "é" * 150, prose(8, 20), passage[:99], passage[:100], "a" * 120, "ab" * 70]
    for i in range(60):
        a, b = sorted(rng.randrange(len(passage)) for _ in range(2))
        texts.append(prose(50 + i, rng.randrange(30)) + passage[a:b] + prose(150 + i % 20, 25) + "\x00")
    docs = documents(spark, texts).withColumn("spans", F.lit("clash")).withColumn("start", F.lit(1))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length, most_sorted).collect()}
    assert found == expected(texts, length)


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "x" * 300, None, None, None), (1, prose(1, 100), None, None, None)], DOCS)
    assert {r.n_removed for r in remove_repeats(docs).collect()} == {0}
    assert remove_repeats(docs.limit(0)).count() == 0
