"""Scoring a classifier against true labels: metrics, confusion tables, per-class scores.

Everything starts from ``(actual, predicted)`` pairs, which any classifier's
output can be reduced to: the deployed model's guesses against editors'
verdicts, or the retrained model's predictions on held-out rows. One
aggregate turns the pairs into cell counts (at most classes x classes rows),
and every report is arithmetic over those counts, so predictions are scanned
once however many reports are built.

Classes compare as exact strings. Per-class precision is 0 for a class that
is never predicted; support-weighted means weigh only classes that occur as
actual; weighted recall therefore equals accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.operators.clean import CATEGORIES

ACTUAL = "actual"
PREDICTED = "predicted"


# ---------------------------------------------------------------- verdicts


def verdict_reviews(reviews: DataFrame) -> DataFrame:
    """Per item, its latest review with a non-null editor verdict (greatest reviewed_at, then review_id).

    One aggregate with ``max_by`` over a struct: a hot item costs one partial row per task.
    """
    latest = F.max_by(
        F.struct("reviewed_at", "review_id", "editor_category", "model_category"),
        F.struct("reviewed_at", "review_id"),
    )
    return (
        reviews.where(F.col("editor_category").isNotNull())
        .groupBy("item_id")
        .agg(latest.alias("v"))
        .select(
            "item_id",
            F.col("v.reviewed_at").alias("reviewed_at"),
            F.col("v.review_id").alias("review_id"),
            F.col("v.editor_category").alias("editor_category"),
            F.col("v.model_category").alias("model_category"),
        )
    )


def verdict_pairs(reviews: DataFrame) -> DataFrame:
    """``(item_id, actual, predicted, reviewed_at)`` for items whose verdict review carries a model guess."""
    return (
        verdict_reviews(reviews)
        .where(F.col("model_category").isNotNull())
        .select(
            "item_id",
            F.col("editor_category").alias(ACTUAL),
            F.col("model_category").alias(PREDICTED),
            "reviewed_at",
        )
    )


_SQL_VERDICT_PAIRS = """
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY reviewed_at DESC, review_id DESC) AS rk
    FROM editor_reviews WHERE editor_category IS NOT NULL
  ) WHERE rk = 1
),
p AS (SELECT item_id, editor_category AS actual, model_category AS predicted, reviewed_at
      FROM v WHERE model_category IS NOT NULL)
"""


# ---------------------------------------------------------------- metrics


def pair_counts(pairs: DataFrame, *, actual: str = ACTUAL, predicted: str = PREDICTED) -> DataFrame:
    """Cell counts ``(actual, predicted, n)``; one row per non-empty cell."""
    return (
        pairs.groupBy(F.col(actual).alias(ACTUAL), F.col(predicted).alias(PREDICTED))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def per_class_scores(counts: DataFrame) -> DataFrame:
    """Per class occurring as actual or predicted: support, predicted, correct, precision, recall, f1.

    precision is 0 when never predicted; recall and f1 are null when the class never occurs as actual.
    """
    by_actual = counts.groupBy(F.col(ACTUAL).alias("category")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col(ACTUAL) == F.col(PREDICTED), F.col("n")).otherwise(0)).alias("correct"),
    )
    by_pred = counts.groupBy(F.col(PREDICTED).alias("category")).agg(F.sum("n").alias("predicted"))
    joined = by_actual.join(by_pred, "category", "full_outer").select(
        "category",
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
    )
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support"))
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when(r.isNull(), F.lit(None)).when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    return (
        joined.withColumn("precision", precision.cast("double"))
        .withColumn("recall", recall.cast("double"))
        .withColumn("f1", f1.cast("double"))
    )


def classification_metrics(counts: DataFrame) -> DataFrame:
    """One row: ``pairs``, accuracy and support-weighted precision, recall and F1 (null scores when empty)."""
    scores = per_class_scores(counts)
    return scores.agg(
        F.sum("support").cast("long").alias("pairs"),
        F.sum("correct").alias("_correct"),
        F.sum(F.col("support") * F.col("precision")).alias("_wp"),
        F.sum(F.col("support") * F.coalesce(F.col("recall"), F.lit(0.0))).alias("_wr"),
        F.sum(F.col("support") * F.coalesce(F.col("f1"), F.lit(0.0))).alias("_wf"),
    ).select(
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        *[
            F.when(F.col("pairs") > 0, F.col(src) / F.col("pairs")).cast("double").alias(name)
            for name, src in (
                ("accuracy", "_correct"),
                ("weighted_precision", "_wp"),
                ("weighted_recall", "_wr"),
                ("f1", "_wf"),
            )
        ],
    )


def confusion_matrix(counts: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """Zero-filled ``(actual, predicted, n)`` over every pair of classes.

    ``classes`` (one column ``category``) defaults to the classes seen as actual
    or predicted. The class list is bounded by the label set, not by the data:
    it is folded into one array and exploded twice to lay out the grid, and
    the observed cell counts are joined onto it.
    """
    if classes is None:
        classes = counts.select(F.col(ACTUAL).alias("category")).union(
            counts.select(F.col(PREDICTED).alias("category"))
        )
    labels = classes.agg(F.array_sort(F.collect_set("category")).alias("labels"))
    grid = labels.select(F.explode("labels").alias(ACTUAL), "labels").select(
        ACTUAL, F.explode("labels").alias(PREDICTED)
    )
    return grid.join(counts, [ACTUAL, PREDICTED], "left").select(
        ACTUAL, PREDICTED, F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def prediction_reliability(scored: DataFrame) -> DataFrame:
    """Per tenth of stated probability, how often predictions are right: a reliable classifier is as often right as it says.

    ``scored`` has ``category``, ``predicted_category`` and ``probability``.
    Band ``k`` holds probabilities above ``(k - 1) / 10`` and up to ``k / 10``.
    """
    limits = F.array(*[F.lit(k / 10) for k in range(1, 10)])
    band = F.size(F.filter(limits, lambda limit: F.col("probability") > limit)) + 1
    right = F.col("predicted_category") == F.col("category")
    bands = scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("articles"), F.count_if(right).alias("correct"), F.avg("probability").alias("mean_probability")
    )
    return bands.withColumn("accuracy", F.col("correct") / F.col("articles")).orderBy("band")


def confusion_matrix_labelled(counts: DataFrame, names: Sequence[str] = CATEGORIES) -> DataFrame:
    """One row per actual class with one count column per name in ``names`` (0 when none), by actual."""
    pivoted = counts.groupBy(ACTUAL).pivot(PREDICTED, list(names)).agg(F.sum("n"))
    return pivoted.select(
        ACTUAL, *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(c) for c in names]
    ).orderBy(ACTUAL)


def top_confusions(counts: DataFrame, *, n_top: int = 10) -> DataFrame:
    """The ``n_top`` off-diagonal cells by count (ties by actual, predicted), with share of the actual class."""
    support = counts.groupBy(ACTUAL).agg(F.sum("n").alias("_support"))
    off = counts.where((F.col(ACTUAL) != F.col(PREDICTED)) & (F.col("n") >= 1))
    order = [F.desc("n"), F.asc(ACTUAL), F.asc(PREDICTED)]
    top = off.orderBy(*order).limit(n_top)
    # At most n_top rows reach this window.
    return top.join(support, ACTUAL).select(
        ACTUAL,
        PREDICTED,
        "n",
        (F.col("n") / F.col("_support")).alias("share"),
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
    )


def accuracy_by_day(pairs: DataFrame, *, date_col: str = "reviewed_at") -> DataFrame:
    """Per UTC calendar date of ``date_col``: pairs, correct and accuracy, by date."""
    from corpusflow.functions.timeutil import utc_date

    return (
        pairs.groupBy(utc_date(date_col).alias("review_date"))
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(F.col(ACTUAL) == F.col(PREDICTED)).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("pairs"))
        .orderBy("review_date")
    )


def verdict_changes(reviews: DataFrame) -> DataFrame:
    """Items with two or more non-null verdicts: their count, first and latest verdicts, and whether they differ."""
    order = F.struct("reviewed_at", "review_id")
    agg = (
        reviews.where(F.col("editor_category").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.min_by("editor_category", order).alias("first_category"),
            F.max_by("editor_category", order).alias("latest_category"),
        )
        .where(F.col("reviews") >= 2)
    )
    return agg.withColumn("changed", F.col("first_category") != F.col("latest_category"))


def majority_baseline(split: DataFrame, *, category_col: str = "category") -> DataFrame:
    """Scores of always predicting the most frequent training category on test rows whose category was trained.

    The majority label is one value (the top of a per-category count), so it
    is fetched to the driver like any other model parameter.
    """
    train_counts = (
        split.where(F.col("split") == "train").groupBy(category_col).agg(F.count(F.lit(1)).alias("n"))
    )
    top = train_counts.orderBy(F.desc("n"), F.asc(category_col)).select(category_col).limit(1).collect()
    majority = top[0][0] if top else None
    scored = split.where(F.col("split") == "test").join(train_counts.select(category_col), category_col, "left_semi")
    pairs = scored.select(F.col(category_col).alias(ACTUAL), F.lit(majority).cast("string").alias(PREDICTED))
    metrics = classification_metrics(pair_counts(pairs))
    return metrics.select(
        F.lit(majority).cast("string").alias("majority_category"),
        F.col("pairs").alias("test_rows"),
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "f1",
    )


# ---------------------------------------------------------------- DuckDB SQL of the same results

_SQL_PER_CLASS = (
    "WITH"
    + _SQL_VERDICT_PAIRS
    + """,
cls AS (SELECT actual AS category FROM p UNION SELECT predicted FROM p),
s AS (
  SELECT cls.category,
         (SELECT count(*) FROM p WHERE p.actual = cls.category) AS support,
         (SELECT count(*) FROM p WHERE p.predicted = cls.category) AS predicted,
         (SELECT count(*) FROM p WHERE p.actual = cls.category AND p.predicted = cls.category) AS correct
  FROM cls
),
sc AS (
  SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN correct / support END AS recall
  FROM s
)
"""
)

PER_CLASS_SCORES_SQL = (
    _SQL_PER_CLASS
    + """
SELECT category, support, predicted, correct, precision, recall,
       CASE WHEN recall IS NULL THEN NULL WHEN precision + recall > 0
            THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM sc
"""
)

CLASSIFICATION_METRICS_SQL = (
    _SQL_PER_CLASS
    + """,
f AS (SELECT *, CASE WHEN recall IS NULL THEN NULL WHEN precision + recall > 0
                     THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM sc)
SELECT coalesce(sum(support), 0)::BIGINT AS pairs,
       CASE WHEN sum(support) > 0 THEN sum(correct) / sum(support) END AS accuracy,
       CASE WHEN sum(support) > 0 THEN sum(support * precision) / sum(support) END AS weighted_precision,
       CASE WHEN sum(support) > 0 THEN sum(support * coalesce(recall, 0)) / sum(support) END AS weighted_recall,
       CASE WHEN sum(support) > 0 THEN sum(support * coalesce(f1, 0)) / sum(support) END AS f1
FROM f
"""
)

CONFUSION_MATRIX_SQL = (
    "WITH"
    + _SQL_VERDICT_PAIRS
    + """,
cls AS (SELECT actual AS c FROM p UNION SELECT predicted FROM p)
SELECT a.c AS actual, b.c AS predicted,
       (SELECT count(*) FROM p WHERE p.actual = a.c AND p.predicted = b.c) AS n
FROM cls a, cls b
"""
)

CONFUSION_MATRIX_LABELLED_SQL = (
    "WITH"
    + _SQL_VERDICT_PAIRS
    + "\nSELECT actual, "
    + ", ".join(f"count(*) FILTER (WHERE predicted = '{c}') AS {c}" for c in CATEGORIES)
    + "\nFROM p GROUP BY actual ORDER BY actual"
)

TOP_CONFUSIONS_SQL = (
    "WITH"
    + _SQL_VERDICT_PAIRS
    + """,
c AS (SELECT actual, predicted, count(*) AS n FROM p GROUP BY actual, predicted),
s AS (SELECT actual, count(*) AS support FROM p GROUP BY actual)
SELECT c.actual, c.predicted, c.n, c.n / s.support AS share,
       CAST(row_number() OVER (ORDER BY c.n DESC, c.actual, c.predicted) AS INTEGER) AS rank
FROM c JOIN s ON c.actual = s.actual WHERE c.actual <> c.predicted
ORDER BY c.n DESC, c.actual, c.predicted LIMIT 10
"""
)

REVIEW_ACCURACY_BY_DAY_SQL = (
    "WITH"
    + _SQL_VERDICT_PAIRS
    + """
SELECT CAST(reviewed_at AT TIME ZONE 'UTC' AS DATE) AS review_date, count(*) AS pairs,
       count(*) FILTER (WHERE actual = predicted) AS correct,
       (count(*) FILTER (WHERE actual = predicted)) / count(*) AS accuracy
FROM p GROUP BY 1 ORDER BY 1
"""
)

REVIEW_VERDICT_CHANGES_SQL = """
WITH r AS (SELECT * FROM editor_reviews WHERE editor_category IS NOT NULL),
g AS (
  SELECT item_id, count(*) AS reviews,
         arg_min(editor_category, (reviewed_at, review_id)) AS first_category,
         arg_max(editor_category, (reviewed_at, review_id)) AS latest_category
  FROM r GROUP BY item_id HAVING count(*) >= 2
)
SELECT item_id, reviews, first_category, latest_category, first_category <> latest_category AS changed FROM g
"""

MAJORITY_BASELINE_METRICS_SQL = """
WITH cc AS (
  SELECT min(doc_id) AS doc_id, category FROM articles
  WHERE title IS NOT NULL AND summary IS NOT NULL AND body IS NOT NULL AND category IS NOT NULL
  GROUP BY title, summary, body, category
),
s AS (SELECT category,
             CASE WHEN ('0x' || substr(md5('42:' || doc_id::VARCHAR), 1, 8))::BIGINT % 100 >= 80
                  THEN 'test' ELSE 'train' END AS split FROM cc),
tc AS (SELECT category, count(*) AS n FROM s WHERE split = 'train' GROUP BY category),
m AS (SELECT category AS majority_category FROM tc ORDER BY n DESC, category LIMIT 1),
t AS (SELECT s.category FROM s JOIN tc ON s.category = tc.category WHERE s.split = 'test'),
p AS (SELECT count(*) AS test_rows,
             count(*) FILTER (WHERE category = (SELECT majority_category FROM m)) / count(*) AS p FROM t)
SELECT (SELECT majority_category FROM m) AS majority_category, test_rows,
       CASE WHEN test_rows > 0 THEN p END AS accuracy,
       CASE WHEN test_rows > 0 THEN p * p END AS weighted_precision,
       CASE WHEN test_rows > 0 THEN p END AS weighted_recall,
       CASE WHEN test_rows > 0 THEN 2 * p * p / (1 + p) END AS f1
FROM p
"""
