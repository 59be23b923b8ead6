import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from corpusflow.llm import resampling
from tests.llm.conftest import sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").encode().lower().decode())
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def expected(docs: list[tuple], target: list[str | None], percent: int, min_words: int) -> set[tuple]:
    """The draw worked out one document at a time."""
    own = [(i, *features(text)) for i, text, *_ in docs]
    s, t = Counter(b for *_, bs in own for b in bs), Counter(b for text in target for b in features(text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    scored = []
    for i, words, buckets in own:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in buckets)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((x for x in scored if x[1] >= min_words), key=lambda x: (-x[4], x[0]))
    ranks = {x[0]: n + 1 for n, x in enumerate(fit[: percent * len(fit) // 100])}
    return {(i, n, weight, score, ranks.get(i)) for i, _, n, weight, score in scored}


def test_draw_equals_one_worked_out_document_by_document(spark, documents, rng, monkeypatch):
    monkeypatch.setattr(resampling, "PART", 50)
    wanted = [sentence(rng, 30) for _ in range(20)] + [None, "", "É漢 ÀB_c-9"]
    rows = [(i, f"{sentence(rng, rng.randint(1, 60))}\nÉtÉ {i}x_Y", "hot") for i in range(600)]
    rows += [(1000 + i, wanted[i % 20].upper(), "b") for i in range(40)]  # copies, so equal weights
    rows += [(2000, None, "a"), (2001, "", "a"), (2002, "... --", None), (2003, "long " * 20_000, "a")]
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    for percent, min_words in ((5, 20), (50, 0)):
        found = resampling.resample(documents(rows), target, percent=percent, min_words=min_words)
        assert {tuple(r) for r in found.collect()} == expected(rows, wanted, percent, min_words)


def test_empty_tables_and_repeated_rows(documents):
    rows = [(i % 3, f"same words {i % 3}", "s") for i in range(9)] + [(None, "no id", "s")]
    found = resampling.resample(documents(rows), documents([]), percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in found) == list(range(1, 11)) and len(found) == 10
    assert resampling.resample(documents([]), documents(rows)).collect() == []
