"""Grow a labelled corpus from editor verdicts on submissions.

Each merge takes a batch of reviews, keeps each item's latest verdict in the
batch, attaches the submission's raw texts, and upserts the rows into a
keyed table ordered by verdict time (then review id). Because the table
resolves each item to its newest verdict, batches may be merged in any
order, and merging one twice changes nothing: a newer verdict replaces an
older one, never the reverse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators.evaluate import verdict_reviews
from corpusflow.sources.keyed_table import KeyedTable

LABELLED_SCHEMA = (
    "item_id bigint, title string, summary string, body string, category string, labelled_at timestamp, "
    "review_id bigint"
)
LABELLED_COLUMNS = ("item_id", "title", "summary", "body", "category", "labelled_at")


def labelled_rows(new_articles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per item with a verdict in ``reviews`` and a body: raw texts, verdict category and time."""
    verdicts = verdict_reviews(reviews).select(
        "item_id", F.col("editor_category").alias("category"), F.col("reviewed_at").alias("labelled_at"), "review_id"
    )
    texts = (
        new_articles.where(F.col("body").isNotNull())
        .groupBy("item_id")
        .agg(F.first("title").alias("title"), F.first("summary").alias("summary"), F.first("body").alias("body"))
    )
    return verdicts.join(texts, "item_id").select(
        "item_id", "title", "summary", "body", "category", "labelled_at", "review_id"
    )


def labelled_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["item_id"], order_cols=["labelled_at", "review_id"])


def merge_reviews(
    spark: SparkSession, new_articles: DataFrame, reviews: DataFrame, path: str, batch_id: int | None = None
) -> DataFrame:
    """Upsert the verdicts of ``reviews`` into the labelled table at ``path``; return the table.

    Only items whose verdict is new or newer than the table's are written, as
    the next batch unless ``batch_id`` names one; without any, nothing is.
    """
    table = labelled_table(spark, path)
    rows = labelled_rows(new_articles, reviews)
    batches = table.batch_ids()
    if batches:
        known = table.read().select("item_id", F.struct("labelled_at", "review_id").alias("_known"))
        newer = F.col("_known").isNull() | (F.struct("labelled_at", "review_id") > F.col("_known"))
        rows = rows.join(known, "item_id", "left").where(newer).drop("_known")
    if not batches or not rows.isEmpty():
        table.upsert(rows, (max(batches) + 1 if batches else 0) if batch_id is None else batch_id)
    return read_labelled(spark, path)


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    """The labelled corpus: one row per item with its newest verdict."""
    return labelled_table(spark, path).read(schema=LABELLED_SCHEMA).select(*LABELLED_COLUMNS)


# DuckDB SQL of the labelled corpus after merging every review.
MERGE_REVIEWED_ARTICLES_SQL = """
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY reviewed_at DESC, review_id DESC) AS rk
    FROM editor_reviews WHERE editor_category IS NOT NULL
  ) WHERE rk = 1
),
t AS (SELECT DISTINCT ON (item_id) item_id, title, summary, body FROM new_articles WHERE body IS NOT NULL)
SELECT t.item_id, t.title, t.summary, t.body, v.editor_category AS category, v.reviewed_at AS labelled_at
FROM v JOIN t ON v.item_id = t.item_id
"""
