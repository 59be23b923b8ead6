"""Batch reports over the submission feed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.timeutil import later_than, seconds_between

LATE_AFTER_SECONDS = 3600


def feed_quality_by_feed(new_articles: DataFrame) -> DataFrame:
    """Per feed: deliveries, distinct items, redeliveries, items missing a summary or body, late items, mean lag.

    Redeliveries are identical copies, so each item is counted once through a
    per-item aggregate (partial aggregation collapses copies before the
    shuffle); the per-feed figures are then plain sums.
    """
    lag = seconds_between("published_at", "received_at")
    items = new_articles.groupBy("item_id").agg(
        F.first("feed").alias("feed"),
        F.count(F.lit(1)).alias("copies"),
        F.first(F.col("summary").isNull()).alias("no_summary"),
        F.first(F.col("body").isNull()).alias("no_body"),
        F.first(lag).alias("lag"),
        F.first(later_than("published_at", "received_at", LATE_AFTER_SECONDS)).alias("late"),
    )
    return items.groupBy("feed").agg(
        F.sum("copies").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("items"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("redelivered"),
        F.count_if("no_summary").alias("missing_summary"),
        F.count_if("no_body").alias("missing_body"),
        F.count_if("late").alias("late_items"),
        F.avg("lag").alias("mean_lag_seconds"),
    )


FEED_QUALITY_BY_FEED_SQL = f"""
WITH d AS (
  SELECT item_id, any_value(feed) AS feed, count(*) AS copies,
         bool_or(summary IS NULL) AS no_summary, bool_or(body IS NULL) AS no_body,
         any_value((epoch_us(received_at) - epoch_us(published_at)) // 1000000) AS lag,
         bool_or(epoch_us(received_at) - epoch_us(published_at) > {LATE_AFTER_SECONDS * 1_000_000}) AS late
  FROM new_articles GROUP BY item_id
)
SELECT feed, sum(copies)::BIGINT AS deliveries, count(*) AS items, (sum(copies) - count(*))::BIGINT AS redelivered,
       count(*) FILTER (WHERE no_summary) AS missing_summary, count(*) FILTER (WHERE no_body) AS missing_body,
       count(*) FILTER (WHERE late) AS late_items, avg(lag) AS mean_lag_seconds
FROM d GROUP BY feed
"""
