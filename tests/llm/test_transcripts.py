import random

import pytest

from reelflow.llm.transcripts import fit, parse_transcripts, render

# Chat turns in this file are made up.
USER, ASSISTANT = ["how do I bake bread?", "why?", "what about rye?"], ["Mix flour and water.\nWait an hour.", "It rises.\n- then bake"]


def transcript(seed, marks, turns=6, bare=0.2):
    rng, lines, states, truth = random.Random(seed), [], [], []
    for i in range(turns):
        role = ("user", "assistant")[i % 2]
        text = rng.choice(USER if role == "user" else ASSISTANT)
        truth.append((role, text))
        for j, line in enumerate(text.split("\n")):
            lines.append(line if j or rng.random() < bare else marks[i % 2] + line)
            states.append(role + "+" * (j == 0))
    return "\n".join(lines), states, truth


@pytest.fixture(scope="module")
def model(spark):
    rows = [transcript(i, [("Q: ", "A: "), ("User - ", "Bot - ")][i % 2])[:2] for i in range(200)]
    return fit(spark.createDataFrame([*rows, (None, None), ("two\nlines", ["user"])], "text string, states array<string>"))


def test_roles_and_texts_are_recovered(spark, model):
    made = [transcript(1000 + i, [("Q: ", "A: "), ("User - ", "Bot - ")][i % 2]) for i in range(50)]
    rows = parse_transcripts(spark.createDataFrame([(i, m[0]) for i, m in enumerate(made)], "transcript_id long, text string"), model)
    right = sum([tuple(t) for t in r.turns] == made[r.transcript_id][2] for r in rows.collect())
    assert right >= 48


def test_viterbi_matches_every_path(model):
    from itertools import product

    from reelflow.llm.transcripts import observe
    lines = ["Q: why?", "It rises.", "- then bake", "unseen > what?"]

    def chance(path):
        total = model.start[path[0]] + sum(model.step[a, b] for a, b in zip(path, path[1:]))
        for i, s in enumerate(path):
            for fact in observe(lines[i], lines[i - 1] if i else None):
                total += model.seen[fact][s] if fact in model.seen else 0
        return total
    best = max(product(range(len(model.states)), repeat=len(lines)), key=chance)
    assert model.states_of(lines) == [model.states[s] for s in best]


def test_odd_rows(spark, model):
    rows = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (2, "\n\n", "x"), (2, "Q: a <|im_end|>\n" * 3000, "x")],
                                 "transcript_id long, text string, chat string")
    found = parse_transcripts(rows, model).collect()
    assert [len(r.turns) for r in found][:3] == [0, 0, 0] and found[0].chat == ""
    assert found[3].chat.count("<|im_end|>") == len(found[3].turns) > 0
    assert parse_transcripts(rows.limit(0), model).count() == 0
    untrained = fit(spark.createDataFrame([], "text string, states array<string>"))
    assert untrained.turns("Q: a\nb") == [{"role": "user", "text": "Q: a\nb"}]


def test_new_markers_are_understood(spark, model):
    made = [transcript(2000 + i, ("[Customer] > ", "[Agent] > "), turns=200 if i == 0 else 6) for i in range(50)]
    found = [(a, b) for text, states, _ in made for a, b in zip(model.states_of(text.splitlines()), states)]
    assert sum(a == b for a, b in found) > 0.9 * len(found)


def test_rendering():
    assert render([{"role": "user", "text": "hi"}]) == "<|im_start|>user\nhi<|im_end|>\n"
