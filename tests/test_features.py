"""Label index, vocabulary, term counts and deviations: worked examples and DuckDB at sf0.01."""

from __future__ import annotations

import statistics

import pytest
from support import same_rows
from pyspark.ml.feature import StandardScaler
from pyspark.ml.linalg import Vectors

from corpusflow import jobs
from corpusflow.operators import features


def test_label_order(spark):
    df = spark.createDataFrame([(c,) for c in "bbaaczzz"], "category string")
    rows = [(r.category, r.label) for r in features.index_labels(df).orderBy("label").collect()]
    assert rows == [("z", 0.0), ("a", 1.0), ("b", 2.0), ("c", 3.0)]


def test_vocabulary_ranks_by_total_count(spark):
    docs = spark.createDataFrame([(1, list("xxxxxy")), (2, ["y", "w"]), (3, ["y"])], "doc_id long, filtered array<string>")
    rows = [(r.token, r["index"], r.term_count, r.doc_count) for r in features.fit_vocabulary(docs).orderBy("index").collect()]
    assert rows == [("x", 0, 5, 1), ("y", 1, 3, 3), ("w", 2, 1, 1)]


def test_vocabulary_shuffles_tokens_and_not_rows(spark, capsys):
    docs = spark.createDataFrame([(1, ["x", "y", "x"]), (2, ["x"])], "doc_id long, filtered array<string>")
    features.fit_vocabulary(docs).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(token" in plan and "hashpartitioning(doc_id" not in plan


def test_count_vectorize_ignores_unknown_terms(spark):
    vocab = spark.createDataFrame([("a", 0), ("b", 1)], "token string, index int")
    docs = spark.createDataFrame([(1, ["b", "b", "q"]), (2, ["q"])], "doc_id long, filtered array<string>")
    rows = [tuple(r) for r in features.count_vectorize(docs, vocab).collect()]
    assert rows == [(1, "b", 1, 2)]


def test_deviations_match_spark_scaler(spark):
    vocab = spark.createDataFrame([("a", 0), ("b", 1)], "token string, index int")
    counts = spark.createDataFrame([(1, "a", 0, 1), (1, "b", 1, 5), (2, "a", 0, 3), (2, "b", 1, 5)], "doc_id long, token string, index int, n long")
    std = {r.token: r.std for r in features.term_deviations(counts, vocab, 2).collect()}
    assert std["a"] == pytest.approx(2 ** 0.5) and std["b"] == 0.0
    vecs = spark.createDataFrame([(Vectors.dense([1.0, 5.0]),), (Vectors.dense([3.0, 5.0]),)], ["v"])
    model = StandardScaler(inputCol="v", outputCol="s", withMean=False, withStd=True).fit(vecs)
    assert list(model.std) == pytest.approx([std["a"], std["b"]])
    scaled = [list(r.s) for r in model.transform(vecs).collect()]
    assert scaled == [pytest.approx([0.70711, 0.0], abs=1e-5), pytest.approx([2.12132, 0.0], abs=1e-5)]


def test_single_row_has_zero_deviation(spark):
    vocab = spark.createDataFrame([("a", 0)], "token string, index int")
    counts = spark.createDataFrame([(1, "a", 0, 4)], "doc_id long, token string, index int, n long")
    assert features.term_deviations(counts, vocab, 1).first().std == 0.0


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.index_labels, features.INDEX_LABELS_SQL),
        (jobs.fit_vocabulary, features.FIT_VOCABULARY_SQL),
        (jobs.count_vectorize, features.COUNT_VECTORIZE_SQL),
        (jobs.scale_features, features.SCALE_FEATURES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_duckdb_sql(spark, sf01, job, sql):
    assert same_rows(job(spark, sf01), sf01, sql)


def test_deviation_keeps_its_precision_at_many_rows(spark):
    counts = spark.createDataFrame([(1, "a", 3), (2, "a", 5), (1, "b", 1)], "doc_id long, token string, n long")
    vocab = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "token string, index int")
    few = {r.token: r["std"] for r in features.term_deviations(counts, vocab, 4).collect()}
    assert few == pytest.approx({"a": statistics.stdev([3, 5, 0, 0]), "b": statistics.stdev([1, 0, 0, 0]), "c": 0.0})
    large = spark.createDataFrame([(i, "a", 10**9 + i % 2) for i in range(1000)], "doc_id long, token string, n long")
    found = features.term_deviations(large, vocab.where("token = 'a'"), 1000).first()["std"]
    assert found == pytest.approx(statistics.stdev([i % 2 for i in range(1000)]))
    assert {r["std"] for r in features.term_deviations(counts, vocab, 1).collect()} == {0.0}
