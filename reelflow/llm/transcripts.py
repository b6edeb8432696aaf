"""Speaker roles of plain-text transcripts, and their canonical chat form.

A transcript's lines are the observations of a hidden Markov model.  Its states
say who speaks and whether the line starts a turn; a line shows a speaker marker
("Q:", "Agent -"), its length, its end and the line before it.  Probabilities
are counted on transcripts with known states, and the Viterbi algorithm finds
the likeliest states of a new one, also where markers are missing or new.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelflow.llm.tables import text_of

MARKER = re.compile(r"\s*[\[*#]{0,3}\s*([^\W\d_][\w ]{0,20}?)\s*[\]*]{0,3}\s*(?::|>|- )\s*")
BEGINS = "+"
TURNS = "array<struct<role:string,text:string>>"


def observe(line: str, before: str | None) -> tuple[str, ...]:
    """What the model sees of a line: whether it is marked and how, its length, its end, and the line before."""
    marker = MARKER.match(line)
    end = line.rstrip()[-1:]
    return ("form marked" if marker else "form plain",
            "marker " + marker[1].lower() if marker else "marker", f"length {len(line).bit_length()}",
            "end " + (end if end and not end.isalnum() else "word" if end else "empty"),
            "first" if before is None else "after blank" if not before.strip() else "after text")


@dataclass
class RoleModel:
    """Log probabilities; ``states`` are roles, with ``+`` where a line starts a turn.

    A fact that was never seen, such as a new marker, speaks for no state; that
    the line is marked at all still does.
    """

    states: list[str]
    start: np.ndarray
    step: np.ndarray
    seen: dict[str, np.ndarray]
    markers: frozenset[str]

    def states_of(self, lines: list[str]) -> list[str]:
        """The likeliest states of a transcript's lines (Viterbi)."""
        if not lines:
            return []
        score, back = self.start, []
        for i, line in enumerate(lines):
            if i:
                ways = score[:, None] + self.step
                back.append(ways.argmax(axis=0))
                score = ways.max(axis=0)
            for fact in observe(line, lines[i - 1] if i else None):
                score = score + self.seen.get(fact, 0.0)
        path = [int(score.argmax())]
        for choice in reversed(back):
            path.append(int(choice[path[-1]]))
        return [self.states[s] for s in reversed(path)]

    def turns(self, text: str) -> list[dict[str, str]]:
        """Role and text of each turn; markers of known speakers are taken off, blank turns left out."""
        lines, found = text.splitlines(), []
        for line, state in zip(lines, self.states_of(lines)):
            role, begins = state.removesuffix(BEGINS), state.endswith(BEGINS)
            if begins and (marker := MARKER.match(line)) and marker[1].lower() in self.markers:
                line = line[marker.end():]
            if begins or not found or found[-1][0] != role:
                found.append((role, []))
            found[-1][1].append(line)
        cut = [(role, "\n".join(part).strip()) for role, part in found]
        return [{"role": role, "text": part} for role, part in cut if part]


def fit(labelled: DataFrame) -> RoleModel:
    """Count probabilities on rows with ``text`` and ``states``, one state per line of the text.

    Rows whose numbers differ are left out.  The counts that reach the driver are
    bounded by the distinct markers, so give a bounded sample.  Without a labelled
    line the model takes every transcript for one turn of a user.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text, states in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines, states = (text or "").splitlines(), states or []
                if len(lines) != len(states):
                    continue
                for i, (line, state) in enumerate(zip(lines, states)):
                    total["step", states[i - 1] if i else "", state] += 1
                    for fact in observe(line, lines[i - 1] if i else None):
                        total["fact", fact, state] += 1
        keys = list(total)
        yield pa.RecordBatch.from_arrays([*(pa.array([k[i] for k in keys], pa.string()) for i in range(3)),
                                          pa.array([total[k] for k in keys], pa.int64())], ["kind", "given", "state", "n"])

    rows = labelled.select("text", "states").mapInArrow(count, "kind string, given string, state string, n long").groupBy(
        "kind", "given", "state").sum("n").collect()
    states = sorted({r["state"] for r in rows}) or ["user"]
    number = {s: i for i, s in enumerate(states)}
    step, start = np.full((len(states), len(states)), 0.1), np.full(len(states), 0.1)
    facts: dict[str, np.ndarray] = defaultdict(lambda: np.full(len(states), 0.1))
    for kind, given, state, n in rows:
        if kind == "fact":
            facts[given][number[state]] += n
        else:
            (step[number[given]] if given else start)[number[state]] += n
    groups: dict[str, np.ndarray] = defaultdict(lambda: np.full(len(states), 0.1))
    for fact, n in facts.items():
        groups[fact.split(" ")[0]] = groups[fact.split(" ")[0]] + n
    begins = np.array([s.endswith(BEGINS) for s in states])
    markers = {f.removeprefix("marker ") for f, n in facts.items()
               if f.startswith("marker ") and n[begins].sum() > 10 * n[~begins].sum()}
    return RoleModel(
        states, np.log(start / start.sum()), np.log(step / step.sum(axis=1, keepdims=True)),
        {f: np.log(n / groups[f.split(" ")[0]]) for f, n in facts.items()}, frozenset(markers))


def render(turns: list[dict[str, str]]) -> str:
    """ChatML; control tokens inside the text are broken up so that they cannot end a turn."""
    return "".join(f"<|im_start|>{t['role']}\n{t['text'].replace('<|', '< |')}<|im_end|>\n" for t in turns)


def parse_transcripts(transcripts: DataFrame, model: RoleModel, key: str = "transcript_id") -> DataFrame:
    """One row per transcript: its key, the turns recovered from ``text``, and the canonical chat text.

    A null or blank text has no turns and an empty chat.  A transcript is one
    task's work, whatever its length; no rows are exchanged.
    """
    rows = transcripts.select(key, text_of().alias("text"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns = [model.turns(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(turns, kind), pa.array(map(render, turns), pa.string())], [key, "turns", "chat"])

    return rows.mapInArrow(parse, f"{key} {rows.schema[key].dataType.simpleString()}, turns {TURNS}, chat string")
