"""Review coverage: join the submission stream with the review stream, per feed.

Reviews may arrive before or long after their submission, so the two streams
are unioned into one stream of item events and folded per ``item_id`` by a
single streaming aggregation: the item's feed (known once the submission is
seen), whether it has any review, and whether any review settled it with a
verdict. The aggregation state (one row per item) lives in the checkpoint,
so it survives restarts and no late review is ever dropped. Each batch
upserts the changed items' current status into a keyed item table. Once a run
has taken in what arrived, the counts per feed are upserted into a table of
their own, which readers can use without touching the items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.sources.keyed_table import KeyedTable
from corpusflow.streaming.intake import _run_upserts, feed_stream

ITEM_STATUS_SCHEMA = "item_id bigint, feed string, submitted boolean, reviewed boolean, settled boolean"


def item_events(submissions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Both streams as ``(item_id, feed, submitted, reviewed, settled)`` events."""
    subs = submissions.select(
        "item_id", "feed", F.lit(True).alias("submitted"), F.lit(False).alias("reviewed"),
        F.lit(False).alias("settled"),
    )
    revs = reviews.select(
        "item_id", F.lit(None).cast("string").alias("feed"), F.lit(False).alias("submitted"),
        F.lit(True).alias("reviewed"), F.col("editor_category").isNotNull().alias("settled"),
    )
    return subs.unionByName(revs)


def item_status(events: DataFrame) -> DataFrame:
    """Current status per item: its feed and whether it was submitted, reviewed and settled."""
    return events.groupBy("item_id").agg(
        F.max("feed").alias("feed"),
        F.max("submitted").alias("submitted"),
        F.max("reviewed").alias("reviewed"),
        F.max("settled").alias("settled"),
    )


def coverage_by_feed(status: DataFrame) -> DataFrame:
    """Per feed with at least one submission: submitted, reviewed and settled items."""
    subs = status.where(F.col("submitted") & F.col("feed").isNotNull())
    return subs.groupBy("feed").agg(
        F.count(F.lit(1)).alias("submitted"),
        F.count_if(F.col("reviewed")).alias("reviewed"),
        F.count_if(F.col("settled")).alias("settled"),
    )


def review_coverage_by_feed(
    spark: SparkSession,
    submissions_dir: str,
    reviews_dir: str,
    status_table: str,
    checkpoint: str,
    *,
    submissions_pattern: str = "*.parquet",
    reviews_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold both streams into the item status table, then bring the table of counts per feed up to date and return it.

    The counts are kept in ``status_table/by_feed``.
    """
    subs = feed_stream(spark, submissions_dir, submissions_pattern, max_files_per_trigger=max_files_per_trigger)
    revs = feed_stream(spark, reviews_dir, reviews_pattern, max_files_per_trigger=max_files_per_trigger)
    table = KeyedTable(spark, status_table, ["item_id"])
    _run_upserts(item_status(item_events(subs, revs)), table, checkpoint)
    by_feed = KeyedTable(spark, f"{status_table}/by_feed", ["feed"])
    by_feed.upsert(coverage_by_feed(table.read(schema=ITEM_STATUS_SCHEMA)), max(by_feed.batch_ids(), default=-1) + 1)
    return by_feed.read()


# DuckDB SQL of the same result over the whole tables.
STREAM_REVIEW_COVERAGE_BY_FEED_SQL = """
WITH d AS (SELECT DISTINCT item_id, feed FROM new_articles)
SELECT feed, count(*) AS submitted,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM editor_reviews r WHERE r.item_id = d.item_id)) AS reviewed,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM editor_reviews r
                                      WHERE r.item_id = d.item_id AND r.editor_category IS NOT NULL)) AS settled
FROM d GROUP BY feed
"""
