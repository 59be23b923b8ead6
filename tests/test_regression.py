"""The regressions: right optimum, several at a time, and no more traffic for more partitions."""

import numpy as np
import pytest

from corpusflow.operators import classifier as clf
from corpusflow.operators import regression


def table(spark, x, y):
    rows = [(float(c), np.flatnonzero(r).tolist(), r[r > 0].tolist()) for r, c in zip(x, y, strict=True)]
    return spark.createDataFrame(rows, "label double, indices array<int>, values array<double>").repartition(3)


def test_gradients_vanish_at_the_optimum(spark):
    rng = np.random.default_rng(3)
    x, y = rng.poisson(1.0, (400, 6)).astype(float), rng.integers(0, 3, 400)
    mean, deviation, penalties = x.mean(0), x.std(0, ddof=1), (0.0, 0.1)
    data = regression.blocks(table(spark, x, y)).cache()
    fits = regression.fit(data, np.bincount(y).tolist(), mean, deviation, penalties, max_iter=100, tol=1e-6)
    for penalty, (weights, intercepts, losses) in zip(penalties, fits, strict=True):
        scaled = x / deviation
        likely = np.exp(scaled @ weights.T + intercepts)
        likely /= likely.sum(1, keepdims=True)
        assert losses == sorted(losses, reverse=True)
        error = likely - np.eye(3)[y]
        assert error.mean(0) == pytest.approx(np.zeros(3), abs=1e-3)
        assert error.T @ scaled / 400 + penalty * weights == pytest.approx(np.zeros((3, 6)), abs=2e-3)


def test_rare_terms_take_no_room_in_the_tables_and_count_in_full(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x, y = np.zeros((300, 200)), rng.integers(0, 3, 300)
    x[:, :4] = rng.poisson(1.0, (300, 4))
    x[np.arange(300), rng.integers(4, 200, 300)] = rng.integers(1, 9, 300)
    x[7] = 2  # a row with every term
    monkeypatch.setattr(regression, "MANY_TERMS", 100)
    data = regression.blocks(table(spark, x, y)).cache()
    assert sum(len(label) * len(common) for _, label, common, *_ in data.collect()) < 300 * 40
    problem = regression.Problem(np.arange(200), np.arange(3), np.bincount(y), np.zeros(200), np.ones(200))
    weights, start = rng.normal(size=(200, 3)) / 9, rng.normal(size=3)
    [(_, loss, gradient)] = regression._sum_up(data, (200, 3), {0: problem}, {0: (weights, start)})
    likely = np.exp(x @ weights + start)
    likely /= likely.sum(1, keepdims=True)
    error = likely - np.eye(3)[y]
    assert loss == pytest.approx(-np.log(likely[np.arange(300), y]).sum(), rel=1e-4)
    assert gradient == pytest.approx(np.vstack([x.T @ error, error.sum(0)]), abs=0.2)


def test_more_partitions_do_not_mean_more_gradients(spark, monkeypatch):
    rows = [(i, "cat" if i % 2 else "dog", f"{'meow' if i % 2 else 'woof'} word{i % 3}") for i in range(60)]
    train = spark.createDataFrame(rows, "doc_id long, category string, content string").repartition(40)
    parts, fit = [], regression.fit
    monkeypatch.setattr(regression, "fit", lambda data, *a, **k: parts.append(data.getNumPartitions()) or fit(data, *a, **k))
    clf.fit_classifier(train, clf.ClassifierSettings(max_iter=3))
    assert parts == [1]


def test_fits_without_each_fold_are_those_of_the_other_rows_and_count_texts_once(spark, monkeypatch):
    kinds = {"cat": "meow purr", "dog": "woof bark", "owl": "hoot"}
    rows = [(i, list(kinds)[i % 3], f"{kinds[list(kinds)[i % 3]]} word{i % 4} only{i % 5}", i % 5 % 3) for i in range(90)]
    rows.append((90, "yak", "grunt grunt", 1))
    table = spark.createDataFrame(rows, "doc_id long, category string, content string, fold int")
    settings = [clf.ClassifierSettings(reg_param=r, vocab_size=9) for r in (0.01, 0.1)]
    passes, blocks = [], regression.blocks
    monkeypatch.setattr(regression, "blocks", lambda *a: passes.append(a) or blocks(*a))
    found = clf.fit_without_each_fold(table, settings)
    assert len(passes) == 1 and sorted(found) == [0, 1, 2]
    for fold, fits in found.items():
        for own, alone in zip(fits, clf.fit_classifiers(table.where(f"fold != {fold}"), settings), strict=True):
            assert (own.labels, own.vocabulary, own.train_rows) == (alone.labels, alone.vocabulary, alone.train_rows)
            scores = [[r["probabilities"] for r in clf.predict(x, table.drop("category")).orderBy("doc_id").collect()] for x in (own, alone)]
            assert np.array(scores[0]) == pytest.approx(np.array(scores[1]), abs=5e-3)
