from itertools import combinations

import numpy as np
import pytest

from corpusflow.llm import jaccard
from corpusflow.llm.components import connected_components
from corpusflow.llm.scratch import Scratch
from tests.llm.conftest import WORDS, sentence


def shingle_set(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    sets = [shingle_set(text, width) for _, text, _ in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        common = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * common >= percent * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize(("width", "percent", "few_strays"), [(4, 85, 16), (5, 80, 16), (4, 85, 0), (5, 80, 0)])
def test_groups_match_comparing_all_pairs(documents, rng, monkeypatch, width, percent, few_strays):
    monkeypatch.setattr(jaccard, "FEW_STRAYS", few_strays)
    base = sentence(rng, 120).split()
    texts = [None, "", "  \n", "Bame", "bame", "bame  LANA", "one two three", "One two three"]
    for _ in range(60):  # near copies around the limit, most of them linked through others
        copy = list(base)
        for at in rng.sample(range(len(copy)), rng.randint(0, 5)):
            copy[at] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 5 + [sentence(rng, rng.randint(1, 400)) for _ in range(25)]
    rng.shuffle(texts)
    rows = [(1000 - i, text, "s") for i, text in enumerate(texts)]
    found = jaccard.similar_groups(documents(rows), width=width, percent=percent)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, width, percent)


def test_long_texts_of_different_length_and_with_common_passages(documents, rng):
    base, passage = sentence(rng, 1100).split(), sentence(rng, 500)
    texts = [" ".join(base), " ".join(base[:1000]), " ".join(base[:800])]  # their long sketches differ in length
    texts += [f"{sentence(rng, 700)} {passage} {sentence(rng, 300)}" for _ in range(4)]
    rows = [(i, text, "s") for i, text in enumerate(texts)]
    found = jaccard.similar_groups(documents(rows))
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 5, 80)


def test_texts_from_one_template_are_not_all_compared(documents, rng, monkeypatch):
    compared, links = [], jaccard._links

    def counted(pairs, *others):
        compared.append(pairs.count())
        return links(pairs, *others)

    monkeypatch.setattr(jaccard, "_links", counted)
    template, most = sentence(rng, 300), {}
    for n in (60, 240):
        texts = [f"{template} {sentence(rng, rng.randint(45, 60))}" for _ in range(n)]
        rows = [(i, text, "s") for i, text in enumerate([*texts, *[f"{text} end" for text in texts[:5]]])]
        compared.clear()
        found = sorted(tuple(r) for r in jaccard.similar_groups(documents(rows)).collect())
        assert found == brute_force(rows, 5, 80)
        most[n] = sum(compared)
    assert most[240] < 6 * most[60]


def test_folded_sketch_is_the_shorter_sketch():
    shingles = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64))
    long, short = jaccard.parity_sketch(shingles, 64), jaccard.parity_sketch(shingles, 16)
    assert (np.bitwise_xor.reduce(long.reshape(4, 16)) == short).all()


def test_empty_table(documents):
    assert jaccard.similar_groups(documents([])).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    links = spark.createDataFrame([*chain, *[(100, i) for i in range(101, 140)], (7, 7), (None, 3)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(links, Scratch(spark, "test")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}
