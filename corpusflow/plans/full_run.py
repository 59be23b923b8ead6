"""The end-to-end analysis: land exports, clean, profile, top terms, train, evaluate, interpret.

Every step's output is landed or reduced to a small table, and the run
returns one summary row per figure as ``(step, name, value)``. Steps reuse
landed tables: the clean corpus is written once and read by the profiles and
the classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import session, tables
from corpusflow.operators import profile
from corpusflow.plans import analysis
from corpusflow.sources import exports


def full_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stage once and summarise it as ``(step, name, value)`` rows."""
    exports_src = tables.table_path(tables_dir, "article_exports")
    landed = exports.land_exports(
        spark, spark.read.parquet(exports_src), session.derived_path(spark, "landed_exports", exports_src)
    )
    raw = tables.read_table(spark, tables_dir, "articles")
    clean = tables.clean_corpus(spark, tables_dir)
    overview = session.materialize(
        profile.category_overview(clean),
        session.derived_path(spark, "full_run/category_overview", tables.table_path(tables_dir, "articles")),
    )
    top_terms = session.materialize(
        profile.top_terms_by_category(clean),
        session.derived_path(spark, "full_run/top_terms", tables.table_path(tables_dir, "articles")),
    )
    fitted = analysis.fitted_classifier(spark, tables_dir)
    result = analysis.evaluate_fit(spark, tables_dir, fitted)
    metrics = result.metrics.first()
    top_token = result.importance.orderBy("rank").select("token").first()

    figures = [
        ("ingest", "landed_export_rows", float(landed.count())),
        ("clean", "raw_rows", float(raw.count())),
        ("clean", "clean_rows", float(clean.count())),
        ("profile", "categories", float(overview.count())),
        ("top_terms", "term_rows", float(top_terms.count())),
        ("train", "train_rows", float(fitted.train_rows)),
        ("train", "classes", float(len(fitted.labels))),
        ("train", "vocab_size", float(len(fitted.vocabulary))),
        ("evaluate", "test_rows", float(metrics["pairs"])),
    ]
    for name in ("accuracy", "weighted_precision", "weighted_recall", "f1"):
        figures.append(("evaluate", name, None if metrics[name] is None else float(metrics[name])))
    out = spark.createDataFrame(figures, "step string, name string, value double")
    return out.withColumn("detail", F.lit(None).cast("string")).unionByName(
        spark.createDataFrame(
            [("interpret", "top_token", None, top_token["token"] if top_token else None)],
            "step string, name string, value double, detail string",
        )
    )

