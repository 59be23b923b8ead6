"""Recover who says what in plain-text transcripts, and render them as canonical chat turns.

Transcripts mark speakers in many ways and often not at all. A hidden Markov
model reads them line by line: the hidden state is the speaker of a line and
whether the line begins a turn, and what is seen are the kind of speaker marker,
the line's length, and how it and the line before it end. The most likely
sequence of states (Viterbi) fills in turns without a marker from the rhythm of
the talk. The model is counted from transcripts whose speakers are known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
#: A role with ``+`` is a line that begins a turn, without it one that goes on.
STATES = [f"{role}{begins}" for role in ROLES for begins in ("+", "")]

#: Names by which transcripts call the speakers.
ALIASES = {
    "system": {"system", "instructions", "instruction", "context", "sys"},
    "user": {"user", "human", "question", "q", "customer", "prompt", "me", "you"},
    "assistant": {"assistant", "ai", "answer", "a", "bot", "agent", "model", "response"},
}
MARKER = re.compile(r"^\s*(?:[#>*\[(<|]+\s*)?([^\W\d_]{1,20})\s*(?:[|>\])*]+\s*:?|:)[*\s]*")

#: What is seen of a line, with the number of values of each.
SEEN = {"marker": 5, "length": 6, "ending": 4, "before": 5}


def read_line(line: str, before: str | None) -> tuple[tuple[int, ...], str]:
    """The values of ``SEEN`` for a line, and its text without a marker that names a role."""
    marker = MARKER.match(line)
    name = marker.group(1).lower() if marker else ""
    kind = next((i + 1 for i, role in enumerate(ROLES) if name in ALIASES[role]), 4 if marker else 0)
    text = line[marker.end() :] if kind in (1, 2, 3) else line
    length = min(5, len(text.split()).bit_length())
    return (kind, length, _ending(text), 4 if before is None else _ending(before)), text


def _ending(line: str) -> int:
    line = line.rstrip()
    return 0 if not line else 1 if line[-1] == "?" else 2 if line[-1] in ".!…:;" else 3


@dataclass(frozen=True)
class SpeakerModel:
    """Logarithms of the chances of the first state, of each state after another, and of what each state shows."""

    first: np.ndarray
    after: np.ndarray
    shows: dict[str, np.ndarray]

    def states(self, seen: list[tuple[int, ...]]) -> list[int]:
        """The most likely states of the lines of one transcript (Viterbi)."""
        emitted = sum(self.shows[name][:, [s[k] for s in seen]] for k, name in enumerate(SEEN))
        best, back = self.first + emitted[:, 0], []
        for i in range(1, len(seen)):
            ways = best[:, None] + self.after
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + emitted[:, i]
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def fit(labelled: DataFrame) -> SpeakerModel:
    """Count a model from ``labelled(text, states)``, one of ``STATES`` for each line of the text, or null if it is not known.

    Every chance starts from a small count, so a table without rows gives a
    model that knows only that a turn has to begin and that markers tell roles.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[tuple[str, int, int]] = Counter()
        for batch in batches:
            for text, states in zip(batch["text"], batch["states"], strict=True):
                if text is None or states is None:
                    continue
                state_before, line_before = None, None
                for line, state in zip(text.split("\n"), states, strict=False):
                    now = None if state is None else STATES.index(state)
                    if now is not None:
                        if line_before is None:
                            seen["first", now, now] += 1
                        elif state_before is not None:
                            seen["after", state_before, now] += 1
                        for name, value in zip(SEEN, read_line(line, line_before)[0], strict=True):
                            seen[name, now, value] += 1
                    state_before, line_before = now, line
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["kind", "state", "value", "n"])

    counts = labelled.select("text", "states").mapInPandas(count, "kind string, state bigint, value bigint, n bigint")
    tables = {"after": np.full((len(STATES), len(STATES)), 0.1), "first": np.full((len(STATES), len(STATES)), 0.0)}
    tables |= {name: np.full((len(STATES), size), 0.5) for name, size in SEEN.items()}
    for i, state in enumerate(STATES):
        tables["first"][i, i] = 1.0 if state.endswith("+") else 1e-6
        tables["marker"][i, 1 + ROLES.index(state.rstrip("+"))] += 1.0 if state.endswith("+") else 0.0
        for j, following in enumerate(STATES):
            if not following.endswith("+") and following != state.rstrip("+"):
                tables["after"][i, j] = 1e-9  # only the same speaker goes on
    for r in counts.groupBy("kind", "state", "value").agg(F.sum("n").alias("n")).collect():
        tables[r["kind"]][r["state"], r["value"]] += r["n"]
    first = tables["first"].sum(axis=0)
    shows = {name: np.log(tables[name] / tables[name].sum(axis=1, keepdims=True)) for name in SEEN}
    return SpeakerModel(np.log(first / first.sum()), np.log(tables["after"] / tables["after"].sum(axis=1, keepdims=True)), shows)


def split_turns(text: str | None, model: SpeakerModel) -> list[tuple[str, str]]:
    """``(role, text)`` of the turns of one transcript; a null or blank one has none."""
    if not text or not text.strip():
        return []
    lines = text.split("\n")
    read = [read_line(line, lines[i - 1] if i else None) for i, line in enumerate(lines)]
    turns: list[tuple[str, list[str]]] = []
    for line, (seen, bare), state in zip(lines, read, model.states([s for s, _ in read]), strict=True):
        role, begins = STATES[state].rstrip("+"), STATES[state].endswith("+")
        if begins or not turns:
            own = seen[0] and seen[0] < 4 and ROLES[seen[0] - 1] == role
            turns.append((role, [bare if own else line]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(said).strip()) for role, said in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns in one canonical form: a line naming the role, the text, and an end mark."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def format_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """``(conv_id, roles, turns, chat)`` for every row of ``transcripts(conv_id, text)``.

    ``roles`` and ``turns`` list the speakers and what they say, ``chat`` is the
    canonical rendering. A null or blank transcript has empty lists and an empty
    chat. Other columns are ignored.
    """

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [split_turns(text, model) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "conv_id": batch["conv_id"],
                    "roles": [[role for role, _ in t] for t in turns],
                    "turns": [[said for _, said in t] for t in turns],
                    "chat": [render(t) for t in turns],
                }
            )

    schema = "conv_id bigint, roles array<string>, turns array<string>, chat string"
    return transcripts.select("conv_id", "text").mapInPandas(convert, schema)
