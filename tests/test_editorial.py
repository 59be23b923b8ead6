"""Reports for editors. All articles and submissions are made up."""

import datetime as dt
import math

import pytest
from corpusflow.operators import classifier as clf
from corpusflow.operators import evaluate
from corpusflow.plans import submissions
from tests.support import rows_of

MONDAY = dt.datetime(2026, 3, 2)
SUBMISSION = "item_id bigint, published_at timestamp, feed string, summary string, body string"


def test_reliability_bands(spark):
    rows = [("x", "x", 0.3), ("x", "y", math.nextafter(0.3, 1)), ("x", "x", 0.4), ("x", "x", 1.0)]
    scored = spark.createDataFrame(rows, "category string, predicted_category string, probability double")
    found = [tuple(r) for r in evaluate.prediction_reliability(scored).drop("mean_probability").collect()]
    assert found == [(3, 1, 1, 1.0), (4, 2, 1, 0.5), (10, 1, 1, 1.0)]


def test_trending_terms(spark):
    items, later = {1: "elm", 2: "Fox fox", 3: "elm", 4: "elm"}, {5: "fox", 6: "FOX elm", 7: "elm", 8: "the elm"}
    rows = [(i, MONDAY, "f", None, t) for i, t in items.items()] + [(i, MONDAY + dt.timedelta(days=9), "f", None, t) for i, t in later.items()]
    rows += [(9, MONDAY + dt.timedelta(days=21), "f", None, "owl")]  # no items in the week before
    new = spark.createDataFrame(rows + rows[:3], SUBMISSION)
    labelled = new.distinct().selectExpr("item_id", "body", "'pets' AS category")
    found = rows_of(submissions.trending_terms_by_category(labelled, new))
    assert found == [("pets", dt.date(2026, 3, 9), "fox", 1, 2, 1, 0.25)]


@pytest.fixture(scope="module")
def fitted(spark):
    texts = {"pets": ["leash paw", "paw collar day", "leash day", "paw paw"], "trade": ["cargo port", "port day", "cargo tariff"], "energy": ["turbine grid", "grid day"]}
    rows = [(c, text) for c, own in texts.items() for text in own]
    train = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, category string, content string")
    return clf.fit_classifier(train, clf.ClassifierSettings(reg_param=0.01))


def test_explanations_add_up_to_the_models_own_probabilities(spark, fitted):
    texts = {1: "paw leash paw port", 2: "grid day", 3: "never heard", 4: "", 5: "cargo " * 5000}
    new = spark.createDataFrame([(i, MONDAY, "f", None, t) for i, t in [*texts.items(), (1, texts[1]), (6, None)]], SUBMISSION)
    found = {r["item_id"]: r for r in submissions.explain_predictions(fitted, new, n=2).collect()}
    content = new.distinct().where("body IS NOT NULL").withColumnRenamed("body", "content")
    scored = {r["item_id"]: r for r in clf.predict(fitted, content, keep=["item_id"]).collect()}
    weights = {r["token"]: r["per_class"] for r in clf.term_weights(spark, fitted).collect()}
    assert set(found) == set(texts) == set(scored)
    for i, row in found.items():
        by_name = dict(zip(fitted.labels, scored[i]["probabilities"], strict=True))
        own, other = (fitted.labels.index(row[c]) for c in ("predicted_category", "runner_up"))
        words = texts[i].split()
        sums = {w: words.count(w) * (weights[w][own] - weights[w][other]) for w in set(words) & set(weights)}
        best = sorted(((w, x) for w, x in sums.items() if x > 0), key=lambda t: (-t[1], t[0]))[:2]
        assert [(t["token"], t["count"]) for t in row["terms"]] == [(w, words.count(w)) for w, _ in best]
        # The rest is what the other terms and the intercepts add.
        intercepts = fitted.regression.interceptVector.toArray()
        rest = sum(sums.values()) - sum(x for _, x in best) + intercepts[own] - intercepts[other]
        assert math.isclose(row["rest"], rest, abs_tol=1e-6 * max(1, row["log_odds"])) and math.isfinite(row["log_odds"])
        if by_name[row["runner_up"]] > 1e-200:
            ratio = by_name[row["predicted_category"]] / by_name[row["runner_up"]]
            assert math.isclose(row["log_odds"], math.log(ratio), abs_tol=1e-6)
