"""The fitted classifier: pipeline shape, probability laws, accuracy floor and repeatability."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from corpusflow import jobs, tables
from corpusflow.operators import classifier as clf
from corpusflow.plans import analysis


@pytest.fixture(scope="module")
def fitted(spark, sf01):
    return analysis.fitted_classifier(spark, sf01)


def test_six_stages_and_vectorizer_reads_filtered_tokens(fitted):
    stages = fitted.model.stages
    assert len(stages) == 6
    vec = next(s for s in stages if isinstance(s, CountVectorizerModel))
    assert vec.getInputCol() == "filtered"
    assert len(fitted.vocabulary) == len(set(fitted.vocabulary)) <= 10_000


def test_probabilities_and_accuracy(spark, sf01, fitted):
    preds = jobs.predict_category(spark, sf01).collect()
    assert preds
    for r in preds:
        assert sum(r.probabilities) == pytest.approx(1.0, abs=1e-9)
        assert r.probability == max(r.probabilities)
        assert r.predicted_category in fitted.labels
    acc = sum(r.category == r.predicted_category for r in preds) / len(preds)
    base = jobs.majority_baseline_metrics(spark, sf01).first().accuracy
    assert acc >= 0.5 and acc > base


def test_label_names_follow_index_order(spark, sf01, fitted):
    rows = jobs.label_names(spark, sf01).collect()
    assert [r.category for r in rows] == fitted.labels
    index = {r.category: r.label for r in jobs.index_labels(spark, sf01).collect()}
    assert {r.category: r.label for r in rows} == index


def test_misclassified_are_the_wrong_predictions(spark, sf01):
    wrong = {r.doc_id for r in jobs.misclassified_examples(spark, sf01).collect()}
    preds = jobs.predict_category(spark, sf01).collect()
    assert wrong == {r.doc_id for r in preds if r.predicted_category != r.category}


def test_train_evaluate_interpret_row(spark, sf01):
    row = jobs.train_evaluate_interpret(spark, sf01).first()
    assert row.weighted_recall == pytest.approx(row.accuracy)
    for name in ("accuracy", "weighted_precision", "weighted_recall", "f1"):
        assert 0.0 <= row[name] <= 1.0
    split = analysis.split_content(tables.clean_corpus(spark, sf01))
    assert row.train_rows == split.where("split = 'train'").count()
    assert row.classes == split.where("split = 'train'").select("category").distinct().count()


def test_importance_and_coefficients(spark, sf01, fitted):
    coefs = jobs.model_coefficients(spark, sf01)
    assert coefs.count() == len(fitted.labels) * len(fitted.vocabulary)
    top = jobs.token_importance(spark, sf01).orderBy("rank").collect()
    assert len(top) == 20
    assert all(a.weight >= b.weight for a, b in zip(top, top[1:]))


def test_refit_agrees(spark, sf01):
    train = analysis.split_content(tables.clean_corpus(spark, sf01)).where("split = 'train'")
    settings = clf.ClassifierSettings(max_iter=30)
    a = clf.fit_classifier(train, settings)
    b = clf.fit_classifier(train, settings)
    assert a.labels == b.labels and a.vocabulary == b.vocabulary
    assert a.regression.coefficientMatrix.toArray() == pytest.approx(b.regression.coefficientMatrix.toArray(), abs=1e-6)


def test_scoring_submissions(spark, sf01, fitted):
    scored = jobs.score_new_articles(spark, sf01)
    rows = scored.collect()
    news = spark.read.parquet(f"{sf01}/new_articles.parquet")
    with_text = news.where(F.col("summary").isNotNull() | F.col("body").isNotNull())
    assert len(rows) == with_text.select("item_id").distinct().count()
    assert all(r.runner_up != r.predicted_category and 0 < r.confidence <= 1 for r in rows)
    agreement = {r.model: r for r in jobs.model_vs_editor_agreement(spark, sf01).collect()}
    assert agreement["deployed"]["items"] == agreement["retrained"]["items"]
    assert agreement["retrained"].accuracy >= 0.5


def test_stopword_ablation_laws(spark, sf01):
    rows = {r.stopwords: r for r in jobs.stopword_ablation(spark, sf01).collect()}
    assert set(rows) == {True, False}
    assert rows[True].test_rows == rows[False].test_rows
    for r in rows.values():
        assert r.accuracy >= 0.5 and r.weighted_recall == pytest.approx(r.accuracy)
        assert 0 < r.vocab_size <= 10_000


def test_regression_summary_and_top_coefficients(spark, sf01, fitted):
    summary = jobs.fit_logistic_regression(spark, sf01).collect()
    assert sorted(r.category for r in summary) == sorted(fitted.labels)
    assert all(r.iterations is None or r.iterations <= 100 for r in summary)
    stages = [r.kind for r in jobs.train_classifier(spark, sf01).orderBy("stage").collect()]
    assert stages == [
        "StringIndexerModel", "RegexTokenizer", "StopWordsRemover", "CountVectorizerModel",
        "StandardScalerModel", "LogisticRegressionModel",
    ]
    top = jobs.top_coefficients_by_category(spark, sf01).collect()
    assert all(r.coefficient > 0 and r["rank"] <= 10 for r in top)


def test_full_run_reports_every_step(spark, sf01):
    rows = jobs.full_analysis_run(spark, sf01).collect()
    steps = {r.step for r in rows}
    assert steps == {"ingest", "clean", "profile", "top_terms", "train", "evaluate", "interpret"}
    figures = {r.name: r.value for r in rows}
    assert figures["clean_rows"] <= figures["raw_rows"]
    assert figures["accuracy"] >= 0.5


def test_saved_classifier_is_loaded_not_fitted_again(spark, sf01, fitted):
    def fit():
        raise AssertionError("fitted again")

    path = analysis.model_path(spark, sf01)
    assert clf.kept_classifier(spark, path, fitted.settings, fit) is fitted
    loaded = clf.load_classifier(spark, path, fitted.settings)
    assert (loaded.labels, loaded.vocabulary, loaded.train_rows) == (fitted.labels, fitted.vocabulary, fitted.train_rows)
    assert loaded.losses == fitted.losses and len(loaded.losses) > 1
    assert (loaded.regression.coefficientMatrix.toArray() == fitted.regression.coefficientMatrix.toArray()).all()


def test_two_classes_have_a_coefficient_row_each(spark):
    rows = [(i, "cat" if i % 2 else "dog", f"{'meow' if i % 2 else 'woof'} word{i % 3}") for i in range(12)]
    train = spark.createDataFrame(rows, "doc_id long, category string, content string")
    fitted = clf.fit_classifier(train, clf.ClassifierSettings(max_iter=5))
    assert {r.category for r in clf.coefficients(spark, fitted).collect()} == {"cat", "dog"}
    assert clf.predict(fitted, train).where("category = predicted_category").count() == 12
