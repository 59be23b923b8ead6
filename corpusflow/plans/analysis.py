"""Train, evaluate and interpret the category classifier; score new submissions.

The classifier is fitted on the training side of the seeded hash split of
the clean corpus, once per training set and settings, and saved under the
shared folder, where later jobs and applications find it. Evaluation reduces predictions to one small ``(actual, predicted, n)``
aggregate that feeds the metrics, the confusion table and the confusions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import session, tables
from corpusflow.functions.text import clean_body, join_content
from corpusflow.operators import classifier as clf
from corpusflow.operators import evaluate as ev
from corpusflow.operators import features, profile, sampling


def split_content(clean: DataFrame, *, seed: int = 42, test_percent: int = 20) -> DataFrame:
    """``(doc_id, category, content, split)`` for every clean row."""
    return sampling.train_test_split(profile.build_content(clean), seed=seed, test_percent=test_percent)


def training_tokens(spark: SparkSession, tables_dir: str, settings: clf.ClassifierSettings) -> DataFrame:
    """``(doc_id, category, split, filtered)``: the classifier's tokens of every clean row."""
    split = split_content(tables.clean_corpus(spark, tables_dir))
    return split.select(
        "doc_id", "category", "split", features.model_tokens("content", settings.stop_words()).alias("filtered")
    )


def landed_vocabulary(
    spark: SparkSession, tables_dir: str, settings: clf.ClassifierSettings = clf.ClassifierSettings()
) -> DataFrame:
    """The vocabulary of the training rows for ``settings``, landed once and shared by the fit and the reports."""
    src = tables.table_path(tables_dir, "articles")
    path = session.derived_path(spark, f"vocabulary/{_settings_key(settings)}", src)
    return tables.land_once(
        spark,
        lambda: features.fit_vocabulary(
            training_tokens(spark, tables_dir, settings).where(F.col("split") == "train"), vocab_size=settings.vocab_size
        ),
        path,
    )


def fitted_classifier(
    spark: SparkSession, tables_dir: str, settings: clf.ClassifierSettings = clf.ClassifierSettings()
) -> clf.FittedClassifier:
    """The classifier fitted on the training rows of ``articles``' clean corpus, once per version of it and settings."""

    def fit() -> clf.FittedClassifier:
        train = split_content(tables.clean_corpus(spark, tables_dir)).where(F.col("split") == "train")
        return clf.fit_classifier(train, settings, landed_vocabulary(spark, tables_dir, settings))

    return clf.kept_classifier(spark, model_path(spark, tables_dir, settings), settings, fit)


def model_path(
    spark: SparkSession, tables_dir: str, settings: clf.ClassifierSettings = clf.ClassifierSettings()
) -> str:
    """Where the classifier for ``settings`` and the present ``articles`` is saved."""
    return session.derived_path(spark, f"models/{_settings_key(settings)}", tables.table_path(tables_dir, "articles"))


def _settings_key(s: clf.ClassifierSettings) -> str:
    return hashlib.sha256(repr(s).encode()).hexdigest()[:12]


def scored_test_rows(spark: SparkSession, tables_dir: str, fitted: clf.FittedClassifier) -> DataFrame:
    """Test rows whose category occurs in training, scored by ``fitted``."""
    split = split_content(tables.clean_corpus(spark, tables_dir))
    trained = clf.label_table(spark, fitted).select("category")
    # The label table has one row per class.
    test = split.where(F.col("split") == "test").join(F.broadcast(trained), "category", "left_semi")
    return clf.predict(fitted, test, keep=["doc_id", "category"])


@dataclass
class Evaluation:
    """Everything one fit produces: scores, confusion cells, labels and term importance (all lazy)."""

    metrics: DataFrame
    counts: DataFrame
    labels: DataFrame
    importance: DataFrame

    def confusion(self) -> DataFrame:
        """Zero-filled confusion cells over every trained class."""
        return ev.confusion_matrix(self.counts, self.labels.select("category"))


def evaluate_fit(spark: SparkSession, tables_dir: str, fitted: clf.FittedClassifier) -> Evaluation:
    """Score the held-out rows once and derive every report from their cell counts."""
    preds = scored_test_rows(spark, tables_dir, fitted)
    counts_path = session.derived_path(
        spark, f"evaluation/{_settings_key(fitted.settings)}", tables.table_path(tables_dir, "articles")
    )
    counts = session.materialize(
        ev.pair_counts(preds, actual="category", predicted="predicted_category"), counts_path
    )
    metrics = ev.classification_metrics(counts)
    coefs = clf.coefficients(spark, fitted)
    return Evaluation(
        metrics=metrics,
        counts=counts,
        labels=clf.label_table(spark, fitted),
        importance=clf.token_importance(coefs),
    )


def keep_interpretation(
    spark: SparkSession, tables_dir: str, fitted: clf.FittedClassifier, result: Evaluation
) -> str:
    """Write the fit's confusion cells, label names and term importance next to its model; returns the folder."""
    base = session.derived_path(
        spark, f"interpretation/{_settings_key(fitted.settings)}", tables.table_path(tables_dir, "articles")
    )
    result.confusion().write.mode("overwrite").parquet(f"{base}/confusion_matrix")
    result.labels.write.mode("overwrite").parquet(f"{base}/label_names")
    result.importance.write.mode("overwrite").parquet(f"{base}/token_importance")
    return base


def train_evaluate_interpret(
    spark: SparkSession, tables_dir: str, settings: clf.ClassifierSettings = clf.ClassifierSettings()
) -> DataFrame:
    """One row: training rows, scored test rows, classes, vocabulary size and the four test scores."""
    fitted = fitted_classifier(spark, tables_dir, settings)
    result = evaluate_fit(spark, tables_dir, fitted)
    keep_interpretation(spark, tables_dir, fitted, result)
    return result.metrics.select(
        F.lit(fitted.train_rows).cast("long").alias("train_rows"),
        F.col("pairs").alias("test_rows"),
        F.lit(len(fitted.labels)).cast("int").alias("classes"),
        F.lit(len(fitted.vocabulary)).cast("int").alias("vocab_size"),
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "f1",
    )


def stopword_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test scores of the classifier fitted with and without stop-word removal."""
    out = None
    for remove in (True, False):
        settings = clf.ClassifierSettings(remove_stop_words=remove)
        row = train_evaluate_interpret(spark, tables_dir, settings).select(
            F.lit(remove).alias("stopwords"),
            "vocab_size",
            "test_rows",
            "accuracy",
            "weighted_precision",
            "weighted_recall",
            "f1",
        )
        out = row if out is None else out.unionByName(row)
    return out


def predict_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows with their predicted category, its probability and every class probability."""
    fitted = fitted_classifier(spark, tables_dir)
    return scored_test_rows(spark, tables_dir, fitted).select(
        "doc_id", "category", "predicted_category", "probability", "probabilities"
    )


def misclassified_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows the classifier gets wrong, with the predicted class, its probability and the runner-up."""
    fitted = fitted_classifier(spark, tables_dir)
    scored = scored_test_rows(spark, tables_dir, fitted)
    return scored.where(F.col("predicted_category") != F.col("category")).select(
        "doc_id",
        "category",
        "predicted_category",
        "probability",
        clf.runner_up("probabilities", fitted.labels).alias("runner_up"),
    )


def submission_content(new_articles: DataFrame) -> DataFrame:
    """One row per distinct submission with ``content`` = summary and cleaned body (null parts skipped).

    Redeliveries are identical rows.
    Items with neither summary nor body get no row.
    """
    items = new_articles.distinct()
    return items.where(F.col("summary").isNotNull() | F.col("body").isNotNull()).withColumn(
        "content", join_content("summary", clean_body("body"))
    )


def score_submissions(fitted: clf.FittedClassifier, new_articles: DataFrame) -> DataFrame:
    """``(item_id, feed, published_at, predicted_category, confidence, runner_up)`` per distinct submission."""
    scored = clf.predict(fitted, submission_content(new_articles), keep=["item_id", "feed", "published_at"])
    return scored.select(
        "item_id",
        "feed",
        "published_at",
        "predicted_category",
        F.array_max("probabilities").alias("confidence"),
        clf.runner_up("probabilities", fitted.labels).alias("runner_up"),
    )


def score_new_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every distinct submission and write the predictions for editors."""
    fitted = fitted_classifier(spark, tables_dir)
    src = tables.table_path(tables_dir, "new_articles")
    target = session.derived_path(spark, "scored_submissions", src, tables.table_path(tables_dir, "articles"))
    scored = score_submissions(fitted, spark.read.parquet(src)).select(
        "item_id", "feed", "predicted_category", "confidence", "runner_up"
    )
    return session.materialize(scored, target)


def model_vs_editor_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployed and retrained classifier scored against editors' verdicts on the same items."""
    fitted = fitted_classifier(spark, tables_dir)
    pairs = ev.verdict_pairs(tables.read_table(spark, tables_dir, "editor_reviews"))
    content = submission_content(tables.read_table(spark, tables_dir, "new_articles")).select("item_id", "content")
    items = pairs.join(content, "item_id")
    deployed = ev.classification_metrics(ev.pair_counts(items)).select(F.lit("deployed").alias("model"), "*")
    retrained_preds = clf.predict(fitted, items.select("item_id", "actual", "content"), keep=["item_id", "actual"])
    retrained = ev.classification_metrics(
        ev.pair_counts(retrained_preds, actual="actual", predicted="predicted_category")
    ).select(F.lit("retrained").alias("model"), "*")
    return deployed.unionByName(retrained).withColumnRenamed("pairs", "items").select(
        "model", "items", "accuracy", "weighted_precision", "weighted_recall", "f1"
    )
