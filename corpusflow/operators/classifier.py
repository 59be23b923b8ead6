"""The bag-of-words category classifier: a six-stage Spark ML pipeline.

Stages: label index -> tokenizer -> stop-word filter -> vocabulary counts ->
scaler (divide by the training standard deviation, no centring) ->
unregularised multinomial logistic regression.

The label index and the vocabulary are computed first with deterministic
DataFrame aggregates (:mod:`corpusflow.operators.features`) and enter the
pipeline as fitted models, so the fit is reproducible and does not depend on
partitioning; the scaler is fitted by Spark ML and the regression by
:mod:`corpusflow.operators.regression`. The result is one ordinary ``PipelineModel`` that scores raw ``content``.

The texts are turned into counts once; only labels and counts are persisted for
the duration of the fit. Only model-sized values reach the driver: labels,
vocabulary, coefficients.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    RegexTokenizer,
    StandardScaler,
    StandardScalerModel,
    StopWordsRemover,
    StringIndexerModel,
)
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow import session
from corpusflow.functions.stopwords import SPARK_ENGLISH_STOP_WORDS
from corpusflow.functions.text import WHITESPACE_RUN
from corpusflow.operators import features, regression


#: Fewer training rows are not worth another task.
ROWS_A_PART = 4000


@dataclass(frozen=True)
class ClassifierSettings:
    """Settings of one fit. The defaults are the baseline model's."""

    vocab_size: int = 10_000
    remove_stop_words: bool = True
    max_iter: int = 100
    tol: float = 1e-6
    reg_param: float = 0.0
    elastic_net_param: float = 0.0
    standardization: bool = True
    fit_intercept: bool = True
    family: str = "multinomial"
    label_col: str = "category"
    content_col: str = "content"

    def is_plain(self) -> bool:
        """Whether the regression has at most an L2 penalty, so that :mod:`regression` can fit it."""
        penalty = self.reg_param == 0 or (self.elastic_net_param == 0 and self.standardization)
        return penalty and self.fit_intercept and self.family == "multinomial"

    def stop_words(self) -> list[str]:
        return list(SPARK_ENGLISH_STOP_WORDS) if self.remove_stop_words else []


@dataclass
class FittedClassifier:
    """A fitted pipeline with its model-sized parts at hand; ``losses`` has the loss before and after each iteration."""

    model: PipelineModel
    labels: list[str]
    vocabulary: list[str]
    settings: ClassifierSettings
    train_rows: int
    losses: list[float]

    @property
    def regression(self) -> LogisticRegressionModel:
        return next(s for s in self.model.stages if isinstance(s, LogisticRegressionModel))


def count_stages(labels: list[str], vocabulary: list[str], settings: ClassifierSettings) -> list[Transformer]:
    """The four stages from text to counts, fitted by their label index and vocabulary."""
    s = settings
    indexer = StringIndexerModel.from_labels(labels, inputCol=s.label_col, outputCol="label", handleInvalid="error")
    tokenizer = RegexTokenizer(
        inputCol=s.content_col, outputCol="tokens", pattern=WHITESPACE_RUN, gaps=True, toLowercase=True,
        minTokenLength=1,
    )
    remover = StopWordsRemover(inputCol="tokens", outputCol="filtered", stopWords=s.stop_words(), caseSensitive=False)
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="filtered", outputCol="counts")
    return [indexer, tokenizer, remover, vectorizer]


def fit_classifier(
    train: DataFrame, settings: ClassifierSettings = ClassifierSettings(), vocabulary: DataFrame | None = None
) -> FittedClassifier:
    """Fit the pipeline on ``train`` (columns ``doc_id``, label and content).

    ``vocabulary`` (``token, index``) may be passed when it was already
    computed from the same training rows by :func:`features.fit_vocabulary`.
    """
    return fit_classifiers(train, [settings], vocabulary)[0]


def fit_classifiers(
    train: DataFrame, settings: Sequence[ClassifierSettings], vocabulary: DataFrame | None = None
) -> list[FittedClassifier]:
    """A classifier for each of ``settings``, which may differ in what the regression uses only.

    The texts are counted once and the regressions take their steps together.
    """
    s = settings[0]
    label_rows = features.index_labels(train, category_col=s.label_col).orderBy("label").collect()
    labels = [r[s.label_col] for r in label_rows]
    if vocabulary is None:
        docs = train.select("doc_id", features.model_tokens(s.content_col, s.stop_words()).alias("filtered"))
        vocabulary = features.fit_vocabulary(docs, vocab_size=s.vocab_size)
    words = [r["token"] for r in vocabulary.orderBy("index").select("token").collect()]
    stages = count_stages(labels, words, s)
    # Each step of the fit moves a gradient for every part, so there are no more parts than tasks can run at once.
    train_rows = sum(r["train_rows"] for r in label_rows)
    parts = _parts(train, train_rows)
    counts = PipelineModel(stages).transform(train).select("doc_id", "label", "counts")
    counts = counts.repartition(parts, "doc_id").sortWithinPartitions("doc_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler = StandardScaler(inputCol="counts", outputCol="scaled_counts", withMean=False, withStd=True).fit(counts)
        fits = _fit_regressions(counts, scaler, [r["train_rows"] for r in label_rows], settings)
    finally:
        counts.unpersist()
    return [
        FittedClassifier(
            model=PipelineModel([*stages, scaler, fitted]),
            labels=labels,
            vocabulary=words,
            settings=own,
            train_rows=train_rows,
            losses=losses,
        )
        for own, (fitted, losses) in zip(settings, fits, strict=True)
    ]


def _parts(rows: DataFrame, n: int) -> int:
    return min(rows.sparkSession.sparkContext.defaultParallelism, -(-n // ROWS_A_PART))


def fit_without_each_fold(rows: DataFrame, settings: Sequence[ClassifierSettings]) -> dict[int, list[FittedClassifier]]:
    """For every ``fold`` of ``rows`` the classifiers of :func:`fit_classifiers` for the rows of all other folds.

    Each has a label index, vocabulary and deviations of its own. The texts are
    counted once for all folds, and all regressions take their steps together.
    There must be two folds or more.
    """
    s = settings[0]
    sizes: dict[int, dict[str, int]] = {}
    for r in rows.groupBy("fold", s.label_col).count().collect():  # one row per fold and class
        sizes.setdefault(r["fold"], {})[r[s.label_col]] = r["count"]
    folds = sorted(sizes)
    if not all(own.is_plain() and (own.max_iter, own.tol) == (s.max_iter, s.tol) for own in settings):
        return {fold: fit_classifiers(rows.where(F.col("fold") != fold), settings) for fold in folds}
    tokens = rows.select("fold", F.explode(features.model_tokens(s.content_col, s.stop_words())).alias("token"))
    totals = tokens.groupBy("token").agg(*[F.count_if(F.col("fold") != fold).alias(f"without_{fold}") for fold in folds])
    totals = totals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        words = {}
        for fold in folds:
            n = F.col(f"without_{fold}")
            words[fold] = [r["token"] for r in totals.where(n > 0).orderBy(n.desc(), "token").limit(s.vocab_size).select("token").collect()]
    finally:
        totals.unpersist()
    all_words, all_labels = (sorted(set().union(*found)) for found in (words.values(), sizes.values()))
    word_place, label_place = ({x: i for i, x in enumerate(names)} for names in (all_words, all_labels))
    counts = PipelineModel(count_stages(all_labels, all_words, s)).transform(rows).select("doc_id", "fold", "label", "counts")
    parts = _parts(rows, sum(n for own in sizes.values() for n in own.values()))
    counts = counts.repartition(parts, "doc_id").sortWithinPartitions("fold", "doc_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = Summarizer.metrics("count", "mean", "variance").summary(F.col("counts")).alias("counts")
        moments = {r["fold"]: r["counts"] for r in counts.groupBy("fold").agg(summary).collect()}
        labels, scalers, problems = {}, {}, []
        for fold in folds:
            rest = [own for own in folds if own != fold]
            class_rows = {c: sum(sizes[own].get(c, 0) for own in rest) for c in set().union(*(sizes[own] for own in rest))}
            labels[fold] = sorted(class_rows, key=lambda c: (-class_rows[c], c))
            terms = np.array([word_place[w] for w in words[fold]], np.int64)
            scalers[fold] = mean, deviation = _joint_moments([moments[own] for own in rest], terms)
            own = terms, np.array([label_place[c] for c in labels[fold]]), np.array([class_rows[c] for c in labels[fold]]), mean, deviation
            problems += [regression.Problem(*own, each.reg_param, fold) for each in settings]
        vector = F.unwrap_udt("counts")
        entries = counts.select("label", vector["indices"].alias("indices"), vector["values"].alias("values"), "fold")
        data = regression.blocks(entries).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fits = regression.fit_each(data, (len(all_words), len(all_labels)), problems, max_iter=s.max_iter, tol=s.tol)
        finally:
            data.unpersist()
    finally:
        counts.unpersist()
    found: dict[int, list[FittedClassifier]] = {fold: [] for fold in folds}
    for i, (problem, (weights, intercepts, losses)) in enumerate(zip(problems, fits, strict=True)):
        fold, own = problem.left_out, settings[i % len(settings)]
        stages = count_stages(labels[fold], words[fold], s)
        fitted = [_scaler_model(rows.sparkSession, *scalers[fold]), _regression_model(rows.sparkSession, weights, intercepts)]
        found[fold].append(FittedClassifier(PipelineModel([*stages, *fitted]), labels[fold], words[fold], own, int(problem.class_rows.sum()), losses))
    return found


def _joint_moments(folds: list[Row], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample standard deviation of the counts of ``terms`` over several folds, from those of each."""
    sizes = np.array([[own["count"]] for own in folds], float)
    means, variances = (np.array([own[name].toArray()[terms] for own in folds]) for name in ("mean", "variance"))
    n, mean = sizes.sum(), (sizes * means).sum(0) / sizes.sum()
    squares = ((sizes - 1) * variances + sizes * (means - mean) ** 2).sum(0)
    return mean, np.sqrt(squares / max(n - 1, 1))


def _scaler_model(spark: SparkSession, mean: np.ndarray, deviation: np.ndarray) -> StandardScalerModel:
    """Spark ML's model that divides counts by ``deviation``."""
    parts = [_py2java(spark.sparkContext, DenseVector(x)) for x in (deviation, mean)]
    name = "org.apache.spark.ml.feature.StandardScalerModel"
    model = StandardScalerModel(JavaWrapper._new_java_obj(name, f"scaler_{uuid.uuid4().hex[:12]}", *parts))
    return model.setInputCol("counts").setOutputCol("scaled_counts")


def _fit_regressions(
    counts: DataFrame, scaler: StandardScalerModel, class_rows: list[int], settings: Sequence[ClassifierSettings]
) -> list[tuple[LogisticRegressionModel, list[float]]]:
    """The regression of each of ``settings`` with its losses.

    Those with at most an L2 penalty take their steps together, one job for all
    of them; Spark ML fits the others.
    """
    together: dict[tuple[int, float], list[int]] = {}
    found: dict[int, tuple[LogisticRegressionModel, list[float]]] = {}
    for i, s in enumerate(settings):
        if s.is_plain():
            together.setdefault((s.max_iter, s.tol), []).append(i)
        else:
            fitted = _regression(s).fit(scaler.transform(counts))
            found[i] = fitted, [float(x) for x in fitted.summary.objectiveHistory]
    vector = F.unwrap_udt("counts")
    rows = counts.select("label", vector["indices"].alias("indices"), vector["values"].alias("values"))
    data = regression.blocks(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for (max_iter, tol), members in together.items():
            penalties = [settings[i].reg_param for i in members]
            fits = regression.fit(
                data, class_rows, scaler.mean.toArray(), scaler.std.toArray(), penalties, max_iter=max_iter, tol=tol
            )
            for i, (weights, intercepts, losses) in zip(members, fits, strict=True):
                found[i] = _regression_model(counts.sparkSession, weights, intercepts), losses
    finally:
        data.unpersist()
    return [found[i] for i in range(len(settings))]


def _regression_model(spark: SparkSession, weights: np.ndarray, intercepts: np.ndarray) -> LogisticRegressionModel:
    """Spark ML's model with these coefficients ``(class, term)``; intercepts are centred, as Spark ML does."""
    matrix = DenseMatrix(*weights.shape, weights.ravel(order="F"))
    parts = [_py2java(spark.sparkContext, x) for x in (matrix, DenseVector(intercepts - intercepts.mean()))]
    name = "org.apache.spark.ml.classification.LogisticRegressionModel"
    model = LogisticRegressionModel(JavaWrapper._new_java_obj(name, f"regression_{uuid.uuid4().hex[:12]}", *parts, len(intercepts), True))
    return model.setFeaturesCol("scaled_counts")


def _regression(s: ClassifierSettings) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="scaled_counts",
        labelCol="label",
        maxIter=s.max_iter,
        tol=s.tol,
        regParam=s.reg_param,
        elasticNetParam=s.elastic_net_param,
        standardization=s.standardization,
        fitIntercept=s.fit_intercept,
        family=s.family,
    )


def save_classifier(spark: SparkSession, fitted: FittedClassifier, path: str) -> None:
    """Write the pipeline to ``path``, then what it does not hold itself to ``path/fit``, which marks it complete."""
    fitted.model.write().overwrite().save(path)
    fit = spark.createDataFrame([(fitted.train_rows, fitted.losses)], "train_rows long, losses array<double>")
    fit.write.parquet(f"{path}/fit")


def load_classifier(spark: SparkSession, path: str, settings: ClassifierSettings) -> FittedClassifier:
    """The classifier that :func:`save_classifier` wrote to ``path``, fitted with ``settings``."""
    model, fit = PipelineModel.load(path), spark.read.parquet(f"{path}/fit").first()
    return FittedClassifier(
        model=model,
        labels=list(model.stages[0].labelsArray[0]),
        vocabulary=list(model.stages[3].vocabulary),
        settings=settings,
        train_rows=fit["train_rows"],
        losses=fit["losses"],
    )


_KEPT: dict[str, FittedClassifier] = {}
_KEPT_LOCK = threading.Lock()


def kept_classifier(
    spark: SparkSession, path: str, settings: ClassifierSettings, fit: Callable[[], FittedClassifier]
) -> FittedClassifier:
    """The classifier saved at ``path``; ``fit`` makes it when there is none.

    ``path`` must stand for the training data and the settings.
    """
    with _KEPT_LOCK:
        if not session.path_exists(spark, f"{path}/fit/_SUCCESS"):
            _KEPT[path] = fit()
            save_classifier(spark, _KEPT[path], path)
        elif path not in _KEPT:
            _KEPT[path] = load_classifier(spark, path, settings)
        return _KEPT[path]


def label_table(spark, fitted: FittedClassifier) -> DataFrame:
    """``(label, category)`` for every class, in index order."""
    return spark.createDataFrame([(float(i), c) for i, c in enumerate(fitted.labels)], "label double, category string")


def predict(fitted: FittedClassifier, df: DataFrame, *, keep: list[str] | None = None) -> DataFrame:
    """Score ``df`` (a content column; the label column is optional).

    Adds ``prediction`` (class index), ``predicted_category``, ``probabilities``
    (one per class, in label order) and ``probability`` (of the predicted class).
    """
    keep = keep if keep is not None else [c for c in df.columns]
    scored = fitted.model.transform(df)
    names = F.array(*[F.lit(c) for c in fitted.labels])
    probs = vector_to_array("probability")
    out = scored.select(
        *keep,
        F.col("prediction"),
        probs.alias("probabilities"),
    )
    idx = F.col("prediction").cast("int")
    return out.withColumn("predicted_category", F.get(names, idx)).withColumn(
        "probability", F.get(F.col("probabilities"), idx)
    )


def runner_up(probabilities: str = "probabilities", labels: list[str] | None = None):
    """The class with the second largest probability (ties to the lower label) as a category name."""
    ranked = F.array_sort(
        F.transform(F.col(probabilities), lambda p, i: F.struct((-p).alias("neg"), i.alias("i"))),
    )
    second = F.get(ranked, 1)["i"]
    names = F.array(*[F.lit(c) for c in (labels or [])])
    return F.get(names, second)


def coefficients(spark, fitted: FittedClassifier) -> DataFrame:
    """``(category, label, token, index, coefficient)`` for every class and vocabulary term.

    The coefficient matrix (classes x vocabulary, model-sized) leaves the
    driver as one array per class and is exploded in the JVM, then joined to
    the vocabulary by index.
    """
    matrix = fitted.regression.coefficientMatrix.toArray()
    per_class = spark.createDataFrame(
        [(name, float(c), matrix[c].tolist()) for c, name in enumerate(fitted.labels)],
        "category string, label double, coefficients array<double>",
    )
    vocab = spark.createDataFrame([(list(fitted.vocabulary),)], "tokens array<string>").select(
        F.posexplode("tokens").alias("index", "token")
    )
    exploded = per_class.select("category", "label", F.posexplode("coefficients").alias("index", "coefficient"))
    return exploded.join(vocab, "index").select(
        "category", "label", "token", F.col("index").cast("int").alias("index"), "coefficient"
    )


def term_weights(spark: SparkSession, fitted: FittedClassifier) -> DataFrame:
    """``(token, per_class)``: what one occurrence of a vocabulary term adds to the margin of every class, in label order."""
    deviation = next(s for s in fitted.model.stages if isinstance(s, StandardScalerModel)).std.toArray()
    # The scaler turns terms that never vary into 0.
    scale = np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 0)
    weights = (fitted.regression.coefficientMatrix.toArray() * scale).T
    table = pa.table({"token": pa.array(fitted.vocabulary, pa.string()), "per_class": pa.array(list(weights), pa.list_(pa.float64()))})
    return spark.createDataFrame(table)


def token_importance(coefs: DataFrame, *, n: int = 20) -> DataFrame:
    """Top ``n`` terms by mean absolute coefficient across classes, largest first, ties by token."""
    weights = coefs.groupBy("token").agg(F.avg(F.abs("coefficient")).alias("weight"))
    order = [F.desc("weight"), F.asc("token")]
    top = weights.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.select("token", "weight", F.row_number().over(Window.orderBy(*order)).alias("rank"))


def top_coefficients_by_category(coefs: DataFrame, *, k: int = 10) -> DataFrame:
    """Per class, the ``k`` terms with the largest positive coefficients, ties by token."""
    w = Window.partitionBy("category").orderBy(F.desc("coefficient"), F.asc("token"))
    return (
        coefs.where(F.col("coefficient") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", "token", "coefficient", "rank")
    )


def regression_summary(spark, fitted: FittedClassifier) -> DataFrame:
    """Per class: intercept and coefficient norms, with the fit's iterations and final loss."""
    matrix = fitted.regression.coefficientMatrix.toArray()
    intercepts = fitted.regression.interceptVector.toArray()
    iterations = len(fitted.losses) - 1 if fitted.losses else None
    final_loss = fitted.losses[-1] if fitted.losses else None
    rows = [
        (
            name,
            float(c),
            float(intercepts[c]),
            float((matrix[c] ** 2).sum() ** 0.5),
            int((matrix[c] != 0).sum()),
            iterations,
            final_loss,
        )
        for c, name in enumerate(fitted.labels)
    ]
    return spark.createDataFrame(
        rows,
        "category string, label double, intercept double, coefficient_norm double, nonzero_terms long, "
        "iterations int, final_loss double",
    )


def pipeline_stages(spark, fitted: FittedClassifier) -> DataFrame:
    """One row per fitted stage: position, stage type, input and output columns."""
    rows = []
    for i, st in enumerate(fitted.model.stages):
        params = {p.name: v for p, v in st.extractParamMap().items()}
        rows.append(
            (
                i,
                type(st).__name__,
                str(params.get("inputCol", params.get("featuresCol", ""))),
                str(params.get("outputCol", params.get("predictionCol", ""))),
            )
        )
    return spark.createDataFrame(rows, "stage int, kind string, input_col string, output_col string")
