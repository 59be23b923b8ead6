"""Metrics and confusion tables: a worked example, Spark's evaluator, and DuckDB over editor reviews."""

from __future__ import annotations

import pytest
from support import same_rows
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from corpusflow import jobs
from corpusflow.operators import evaluate as ev

# Nine predictions: class 2 is never predicted and class 3 never occurs as actual.
PAIRS = [(0, 0)] * 3 + [(0, 1)] + [(1, 1)] * 2 + [(1, 3)] + [(2, 0)] * 2


def _pairs(spark):
    return spark.createDataFrame([(str(a), str(p)) for a, p in PAIRS], "actual string, predicted string")


def test_worked_example(spark):
    m = ev.classification_metrics(ev.pair_counts(_pairs(spark))).first()
    assert m.pairs == 9
    assert m.accuracy == pytest.approx(5 / 9)
    assert m.weighted_precision == pytest.approx(22 / 45)
    assert m.weighted_recall == pytest.approx(5 / 9)
    assert m.f1 == pytest.approx(14 / 27)


def test_agrees_with_spark_evaluator(spark):
    df = spark.createDataFrame([(float(a), float(p)) for a, p in PAIRS], "label double, prediction double")
    for name, col in (("accuracy", "accuracy"), ("weightedPrecision", "weighted_precision"), ("f1", "f1")):
        want = MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        got = ev.classification_metrics(ev.pair_counts(_pairs(spark))).first()[col]
        assert got == pytest.approx(want)


def test_empty_input(spark):
    empty = spark.createDataFrame([], "actual string, predicted string")
    m = ev.classification_metrics(ev.pair_counts(empty)).first()
    assert m.pairs == 0 and m.accuracy is None
    assert ev.confusion_matrix(ev.pair_counts(empty)).count() == 0


def test_confusion_is_zero_filled(spark):
    cells = {(r.actual, r.predicted): r.n for r in ev.confusion_matrix(ev.pair_counts(_pairs(spark))).collect()}
    assert len(cells) == 16 and cells[("2", "2")] == 0 and cells[("0", "0")] == 3
    assert sum(cells.values()) == 9


def test_per_class_laws(spark):
    rows = {r.category: r for r in ev.per_class_scores(ev.pair_counts(_pairs(spark))).collect()}
    assert rows["3"].recall is None and rows["3"].f1 is None
    assert rows["2"].precision == 0.0
    assert sum(r.support for r in rows.values()) == 9 == sum(r.predicted for r in rows.values())


def test_verdict_is_latest_non_null(spark):
    # Made-up reviews of two items: changed verdicts, a later undecided review, a missing model guess.
    reviews = spark.createDataFrame(
        [
            (1, 10, "2026-03-01 00:00:00", "a", "x", "x"),
            (2, 10, "2026-03-02 00:00:00", "b", "x", "y"),
            (3, 10, "2026-03-03 00:00:00", "c", "x", None),
            (4, 11, "2026-03-01 00:00:00", "a", None, "z"),
        ],
        "review_id long, item_id long, reviewed_at string, reviewer string, model_category string, editor_category string",
    ).withColumn("reviewed_at", F.to_timestamp("reviewed_at"))
    pairs = {r.item_id: (r.actual, r.predicted) for r in ev.verdict_pairs(reviews).collect()}
    assert pairs == {10: ("y", "x")}
    changes = ev.verdict_changes(reviews).collect()
    assert [(r.item_id, r.reviews, r.first_category, r.latest_category, r.changed) for r in changes] == [
        (10, 2, "x", "y", True)
    ]


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.classification_metrics, ev.CLASSIFICATION_METRICS_SQL),
        (jobs.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
        (jobs.confusion_matrix_labelled, ev.CONFUSION_MATRIX_LABELLED_SQL),
        (jobs.top_confusions, ev.TOP_CONFUSIONS_SQL),
        (jobs.per_class_scores, ev.PER_CLASS_SCORES_SQL),
        (jobs.review_accuracy_by_day, ev.REVIEW_ACCURACY_BY_DAY_SQL),
        (jobs.review_verdict_changes, ev.REVIEW_VERDICT_CHANGES_SQL),
        (jobs.majority_baseline_metrics, ev.MAJORITY_BASELINE_METRICS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    assert same_rows(job(spark, tables_dir), tables_dir, sql)
