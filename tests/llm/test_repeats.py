import random
from hashlib import sha256

import numpy as np

from corpusflow.llm import repeats


def brute_runs(words: list, min_words: int = 6, min_times: int = 4) -> list[tuple[int, int, int]]:
    """Every maximal stretch for every period, shortest period first; equal stretches count once."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_times + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(min_words, min_times * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def brute_collapse(text: str | None) -> tuple[str, list[tuple[int, int, int]]]:
    words = (text or "").encode().split()
    runs = brute_runs(words)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), runs


def made_texts(rng: random.Random) -> list[str | None]:
    texts = []
    for _ in range(500):
        words = []
        while len(words) < rng.randint(1, 80):
            part = [rng.choice("abAB"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 6))]
            words += part * rng.choice([1, 1, 2, 4, 5, 9]) + part[: rng.randint(0, len(part))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return [*texts, None, "", " \n", "x " * 3000, "é é " * 9, " ".join("ab"[i.bit_count() % 2] for i in range(4096))]


def test_runs_and_collapsed_texts_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TRIED", 300)
    texts = made_texts(random.Random(2))
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    collapsed = repeats.collapse_repeats(docs)
    found = {r["doc_id"]: (r["text"], [tuple(run) for run in r["runs"]]) for r in collapsed.collect()}
    assert found == {i: brute_collapse(text) for i, text in enumerate(texts)}
    for row in repeats.summarize_repeats(collapsed).collect():
        text, runs = brute_collapse(texts[row["doc_id"]])
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        assert tuple(row)[1:5] == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["collapsed_sha256"] == sha256(text.encode()).hexdigest()
        assert row["runs_sha256"] == sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
    assert repeats.collapse_repeats(docs.where("false")).collect() == []


def test_other_sizes_and_squares():
    rng = random.Random(3)
    for times, shortest in ((2, 2), (3, 1), (4, 6)):
        words = [rng.choice("ab") for _ in range(400)]
        codes = np.array([ord(w) - 97 for w in words])
        runs = repeats.find_runs(codes, np.array([0, 400]), min_words=shortest, min_times=times)
        assert [(a, b - a, p) for a, b, p in runs.tolist()] == brute_runs(words, shortest, times)
