import hashlib
import random
import re

from reelflow.llm.prefix_trie import prefix_trie, suffix_sums

TURNS = "conv_id long, turn int, role string, text string"


def slow_trie(rows, listed=()):
    """The same table from nested loops over all beginnings."""
    talks = {c: [] for c in listed}
    for conv, turn, role, text in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns)] for c, turns in talks.items()}
    nodes = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    found = []
    for path, convs in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        parents = {p[:-1] for p in nodes if p}
        ends = ",".join(map(str, sorted(c for c in convs if len(talks[c]) == len(path))))
        found.append((min(convs), len(path), min(nodes[path[:-1]]) if path else None, len(convs),
                      sum(len(p) == len(path) + 1 for p in below), sum(p not in parents for p in below),
                      sum((len(nodes[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=lambda r: r[:2])


def made_up_turns(conversations, seed=4):
    """Turns made up for the test; many conversations begin alike."""
    rng = random.Random(seed)
    return [(c, t, rng.choice(["user", None]) if t % 2 else "assistant", rng.choice(["a b", "a  b", "é\n x y", None, ""]))
            for c in range(0, conversations * 3, 3) for t in range(rng.randrange(7))]


def rows_of(found):
    return sorted(map(tuple, found.collect()), key=lambda r: r[:2])


def test_nodes_match_nested_loops(spark):
    rows = made_up_turns(120)
    rows += [(-5, None, "user", "first"), (-5, 1, "user", "a b"), (-5, 1, "user", "a b"), (None, 1, "user", "nobody"), (7, 0, None, None)]
    rows += [(10**12, t, "user", f"turn {t}") for t in range(40)]
    listed = [c for c, *_ in rows if c is not None] + [1, 2, 4]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS node", "'x' AS depth")
    everyone = spark.createDataFrame([(c,) for c in [*listed, None]], "conv_id long")
    assert rows_of(prefix_trie(turns, everyone)) == slow_trie(rows, listed)


def test_long_conversation_in_pieces(spark, monkeypatch):
    monkeypatch.setattr("reelflow.llm.prefix_trie.TURNS_AT_ONCE", 3)
    rows = [(c, t, "user", f"turn {t}" if t != 20 + c else "other") for c in (1, 2, 3) for t in range(25)]
    assert rows_of(prefix_trie(spark.createDataFrame(rows, TURNS))) == slow_trie(rows)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_sums_along_a_list(spark):
    order = random.Random(3).sample(range(10**6), 700)
    rows = list(zip(order, [*order[1:], None], range(700)))
    found = {r.arc: r.v for r in suffix_sums(spark.createDataFrame(rows, "arc long, next long, v long"), ["v"]).collect()}
    assert found == {arc: sum(range(i, 700)) for i, arc in enumerate(order)}
