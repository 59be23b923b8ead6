"""Classify submissions as they arrive, once per item, with a saved classifier.

The fitted pipeline is loaded from its saved folder, so a restarted job
scores with exactly the same model. Redeliveries are dropped by streaming
deduplication on ``item_id`` (state in the checkpoint), and predictions are
appended by Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import clean_body, join_content
from corpusflow.streaming.intake import distinct_submissions, feed_stream, run_available


def classify_stream(stream: DataFrame, model: PipelineModel, labels: list[str]) -> DataFrame:
    """``(item_id, published_at, predicted_category, confidence)`` for each distinct submission with text."""
    items = (
        distinct_submissions(stream)
        .where(F.col("summary").isNotNull() | F.col("body").isNotNull())
        .select("item_id", "published_at", join_content("summary", clean_body("body")).alias("content"))
    )
    scored = model.transform(items)
    names = F.array(*[F.lit(c) for c in labels])
    return scored.select(
        "item_id",
        "published_at",
        F.get(names, F.col("prediction").cast("int")).alias("predicted_category"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def classify_submissions(
    spark: SparkSession,
    source_dir: str,
    model_path: str,
    labels: list[str],
    target: str,
    checkpoint: str,
    *,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append predictions for newly arrived submissions to ``target``; returns the prediction table."""
    model = PipelineModel.load(model_path)
    stream = feed_stream(spark, source_dir, pattern, max_files_per_trigger=max_files_per_trigger)
    query = (
        classify_stream(stream, model, labels)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    run_available(query)
    return spark.read.parquet(target)
