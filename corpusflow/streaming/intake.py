"""Structured Streaming over the submission feed: landing and intake monitoring.

The feed is a folder of Parquet files of submissions (new files arrive over
time, in delivery order). Every job takes the source folder, a file-name
pattern, a target and a checkpoint folder; progress and operator state live
in the checkpoint, so a stopped job resumes where it left off, and a rerun
over the same files changes nothing.

Redeliveries are exact copies of an earlier row under the same ``item_id``.
They are dropped by a streaming ``dropDuplicates`` on ``item_id``, whose state
(one key per item ever seen) lives in the checkpoint and therefore spans
micro-batches and restarts. By default no watermark bounds it, because a
redelivery or a late row may come any time later and none may be lost; a
known redelivery horizon can bound it (see :func:`distinct_submissions`). On
a cluster, use the RocksDB state store provider for this state.

Sinks are exactly-once: appends go to Spark's file sink (its metadata log
records each committed batch), and per-window results go to a
:class:`~corpusflow.sources.keyed_table.KeyedTable` keyed by the batch id, so
a replayed batch overwrites itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpusflow import session
from corpusflow.functions.text import clean_body
from corpusflow.functions.timeutil import later_than, seconds_between, utc_date
from corpusflow.sources.keyed_table import KeyedTable

LATE_AFTER_SECONDS = 3600


def feed_stream(
    spark: SparkSession, source_dir: str, pattern: str = "*.parquet", *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files in ``source_dir`` whose names match ``pattern``.

    Where ``pattern`` names a folder, the Parquet files in it are the source, so
    a table may be one file or a folder of part files. Spark knows files by
    path: new files are picked up, a file replaced in place is not read again.
    """
    if "*" not in pattern and session.is_folder(spark, f"{source_dir.rstrip('/')}/{pattern}"):
        source_dir, pattern = f"{source_dir.rstrip('/')}/{pattern}", "*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def distinct_submissions(stream: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """The stream without redeliveries (first delivery of each ``item_id`` kept, across batches and restarts).

    By default every item id ever seen is kept in state, which is exact
    whenever a redelivery comes. A caller that knows redeliveries arrive
    within a horizon (such as ``"7 days"`` of the first delivery's
    ``received_at``) can pass it to bound the state; copies arriving later
    than that would then be landed again.
    """
    if redelivery_horizon:
        return stream.withWatermark("received_at", redelivery_horizon).dropDuplicatesWithinWatermark(["item_id"])
    return stream.dropDuplicates(["item_id"])


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, raising its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def landing_rows(stream: DataFrame) -> DataFrame:
    """Landed columns: raw title and summary, cleaned body and whole-second arrival lag."""
    return stream.select(
        "item_id",
        "published_at",
        "received_at",
        "feed",
        "title",
        "summary",
        clean_body("body").alias("body"),
        seconds_between("published_at", "received_at").alias("lag_seconds"),
    )


def land_submissions(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, *, pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None, redelivery_horizon: str | None = None,
) -> DataFrame:
    """Append each distinct submission once to the Parquet table ``target``; returns the table."""
    stream = distinct_submissions(
        feed_stream(spark, source_dir, pattern, max_files_per_trigger=max_files_per_trigger), redelivery_horizon
    )
    query = (
        landing_rows(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    run_available(query)
    return spark.read.parquet(target)


def _upsert_sink(table: KeyedTable):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    return write


def _run_upserts(df: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    query = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_sink(table))
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def hourly_intake(stream: DataFrame) -> DataFrame:
    """Per event-time clock hour and feed: distinct items and those more than an hour late."""
    late = later_than("published_at", "received_at", LATE_AFTER_SECONDS)
    return (
        distinct_submissions(stream)
        .groupBy(F.window("published_at", "1 hour").alias("w"), "feed")
        .agg(F.count(F.lit(1)).alias("items"), F.count_if(late).alias("late_items"))
        .select(F.col("w.start").alias("window_start"), "feed", "items", "late_items")
    )


def intake_counts_hourly(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, *, pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep hourly intake counts current in a keyed table (changed windows upserted each batch)."""
    table = KeyedTable(spark, target, ["window_start", "feed"])
    stream = feed_stream(spark, source_dir, pattern, max_files_per_trigger=max_files_per_trigger)
    _run_upserts(hourly_intake(stream), table, checkpoint)
    return table.read(schema="window_start timestamp, feed string, items bigint, late_items bigint")


def daily_late_arrivals(stream: DataFrame) -> DataFrame:
    """Per UTC arrival date and feed: items, late items, largest and mean lag in whole seconds."""
    lag = seconds_between("published_at", "received_at")
    return (
        distinct_submissions(stream)
        .select(
            utc_date("received_at").alias("arrival_date"),
            "feed",
            lag.alias("lag"),
            later_than("published_at", "received_at", LATE_AFTER_SECONDS).alias("late"),
        )
        .groupBy("arrival_date", "feed")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if("late").alias("late_items"),
            F.max("lag").alias("max_lag_seconds"),
            F.avg("lag").alias("mean_lag_seconds"),
        )
    )


def late_arrivals_daily(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, *, pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep daily late-arrival figures current in a keyed table."""
    table = KeyedTable(spark, target, ["arrival_date", "feed"])
    stream = feed_stream(spark, source_dir, pattern, max_files_per_trigger=max_files_per_trigger)
    _run_upserts(daily_late_arrivals(stream), table, checkpoint)
    return table.read(
        schema="arrival_date date, feed string, items bigint, late_items bigint, max_lag_seconds bigint, "
        "mean_lag_seconds double"
    )


def approx_distinct_by_feed_day(stream: DataFrame, *, lg_k: int = 14) -> DataFrame:
    """Per UTC event date and feed: a HyperLogLog estimate of distinct items (repeats never inflate it).

    The state per group is one sketch of ``2^lg_k`` registers, whatever the
    number of items; no deduplication state is kept.
    """
    return stream.groupBy(utc_date("published_at").alias("event_date"), "feed").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id", lg_k)).cast("long").alias("est_items")
    )


def approx_distinct_items_by_feed_day(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, *, pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep approximate distinct submissions per feed and event day current in a keyed table."""
    table = KeyedTable(spark, target, ["event_date", "feed"])
    stream = feed_stream(spark, source_dir, pattern, max_files_per_trigger=max_files_per_trigger)
    _run_upserts(approx_distinct_by_feed_day(stream), table, checkpoint)
    return table.read(schema="event_date date, feed string, est_items bigint")


# ---------------------------------------------------------------- DuckDB SQL of the same results, over the whole table

_SQL_DISTINCT_ITEMS = "d AS (SELECT DISTINCT ON (item_id) * FROM new_articles ORDER BY item_id, received_at)"
_SQL_LAG = "((epoch_us(received_at) - epoch_us(published_at)) // 1000000)"
_SQL_LATE = f"(epoch_us(received_at) - epoch_us(published_at)) > {LATE_AFTER_SECONDS * 1_000_000}"

STREAM_LAND_NEW_ARTICLES_SQL = f"""
WITH {_SQL_DISTINCT_ITEMS}
SELECT item_id, published_at, received_at, feed, title, summary,
       lower(regexp_replace(regexp_replace(body, '<[^>]+>', '', 'g'), '[^a-zA-Z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')) AS body,
       {_SQL_LAG}::BIGINT AS lag_seconds
FROM d
"""

STREAM_INTAKE_COUNTS_HOURLY_SQL = f"""
WITH {_SQL_DISTINCT_ITEMS}
SELECT date_trunc('hour', published_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, feed, count(*) AS items,
       count(*) FILTER (WHERE {_SQL_LATE}) AS late_items
FROM d GROUP BY 1, 2
"""

STREAM_LATE_ARRIVALS_DAILY_SQL = f"""
WITH {_SQL_DISTINCT_ITEMS}
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, feed, count(*) AS items,
       count(*) FILTER (WHERE {_SQL_LATE}) AS late_items,
       max({_SQL_LAG})::BIGINT AS max_lag_seconds, avg({_SQL_LAG}) AS mean_lag_seconds
FROM d GROUP BY 1, 2
"""
