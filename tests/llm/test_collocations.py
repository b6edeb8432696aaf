import random
import re
from collections import Counter

import numpy as np

from reelflow.llm.collocations import HatTrie, collocations, distinct_rows
from tests.llm.helpers import DOCS


def slow_collocations(rows, least, top):
    """The same ranking from plain counts of every phrase."""
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        f = counts.setdefault(lang, Counter())
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and frequent[p] >= f[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -s)
                  for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def made_up_rows():
    rng = random.Random(11)
    words = ["the", "The", "of", "new", "york", "é", "É", "a b", "x", "y", "z\x00", "long" * 30]
    rows = [("".join(rng.choice(words) + rng.choice(["  ", " ", "\t", " ", ", ", ". ", "\r\n", " "]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "de", None])) for _ in range(300)]
    rows += [("one two three four five six", "en")] * 30 + [(None, "en"), ("", None), (" ,.\n", "de"), ("pair pair pair pair", "en")]
    rows.append((" ".join(rng.choice(words) for _ in range(20000)), "en"))
    return rows


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, None) for i, (t, lang) in enumerate(rows)], DOCS)


def test_ranking_matches_plain_counts(spark):
    rows = made_up_rows()
    docs = table(spark, rows).selectExpr("*", "1 AS phrase", "2 AS n")
    found = sorted(map(tuple, collocations(docs, least=12, top=50).collect()))
    assert found == slow_collocations(rows, 12, 50)
    assert len(found) > 60


def test_small_tries_spill_without_changing_counts(spark):
    rows = made_up_rows()
    assert sorted(map(tuple, collocations(table(spark, rows), least=12, top=50, limit=40).collect())) == \
        slow_collocations(rows, 12, 50)


def test_empty_table(spark):
    assert collocations(table(spark, [(None, None)]).limit(0)).count() == 0
    assert collocations(table(spark, [(None, None)])).count() == 0


def test_trie_bursts_and_spills_whole_subtrees():
    rng = np.random.default_rng(2)
    trie, expected, spilled = HatTrie(burst=5), Counter(), Counter()
    for _ in range(30):
        for k in (1, 2, 3, 5):
            phrases = rng.integers(1, 6, (40, k))
            expected.update(map(tuple, phrases.tolist()))
            trie.add(*distinct_rows(list(phrases.T)))
        size = trie.size
        run = list(trie.spill(keep=60))
        assert [key for key, _ in run] == sorted(key for key, _ in run)
        assert trie.size == size - len(run) <= 60
        spilled.update({tuple(np.frombuffer(key, ">u4").tolist()): n for key, n in run})
    spilled.update({tuple(np.frombuffer(key, ">u4").tolist()): n for key, n in trie.spill()})
    assert spilled == expected and trie.size == 0
