"""Streams over a feed split into files, with stops and restarts, against the whole-table answers."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from support import norm, rows_of, run_sql
from pyspark.sql import Window
from pyspark.sql import functions as F

from corpusflow.plans import analysis
from corpusflow.sources.keyed_table import KeyedTable
from corpusflow.streaming import classify, coverage, intake


def _split_feed(spark, table_path, out_dir, parts, order_col):
    """Write the table as ``parts`` files in ``order_col`` order, as a feed would deliver it."""
    ranked = spark.read.parquet(table_path).withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{out_dir}/part{p:02d}")
    return [f"{out_dir}/part{p:02d}" for p in range(1, parts + 1)]


def _feed(spark, sf01, scratch, table="new_articles", order="received_at", parts=4):
    staged = _split_feed(spark, f"{sf01}/{table}.parquet", f"{scratch}/staged_{table}", parts, order)
    return staged


def _deliver(spark, staged, feed_dir, upto):
    """Drop the first ``upto`` staged parts into the feed folder as single files (once each)."""
    os.makedirs(feed_dir, exist_ok=True)
    for i, path in enumerate(staged[:upto]):
        target = f"{feed_dir}/batch{i:02d}.parquet"
        if not os.path.exists(target):
            pq.write_table(pq.read_table(path), target, coerce_timestamps="us", allow_truncated_timestamps=True)


def _table_rows(df):
    return rows_of(df)


def _expected(sf01, sql):
    return sorted((tuple(norm(x) for x in r) for r in run_sql(sf01, sql)), key=repr)


def test_landing_survives_restarts(spark, sf01, scratch):
    staged = _feed(spark, sf01, scratch)
    feed = f"{scratch}/feed"
    target, ckpt = f"{scratch}/landed", f"{scratch}/ckpt"
    for upto in (1, 3, 4, 4):
        _deliver(spark, staged, feed, upto)
        landed = intake.land_submissions(spark, feed, target, ckpt, pattern="*.parquet", max_files_per_trigger=1)
    assert _table_rows(landed) == _expected(sf01, intake.STREAM_LAND_NEW_ARTICLES_SQL)


def test_landing_with_redelivery_horizon(spark, sf01, scratch):
    staged = _feed(spark, sf01, scratch)
    feed = f"{scratch}/feed"
    _deliver(spark, staged, feed, 4)
    landed = intake.land_submissions(
        spark, feed, f"{scratch}/landed", f"{scratch}/ckpt", max_files_per_trigger=1, redelivery_horizon="30 days"
    )
    assert _table_rows(landed) == _expected(sf01, intake.STREAM_LAND_NEW_ARTICLES_SQL)


@pytest.mark.parametrize(
    "runner, sql",
    [
        (intake.intake_counts_hourly, intake.STREAM_INTAKE_COUNTS_HOURLY_SQL),
        (intake.late_arrivals_daily, intake.STREAM_LATE_ARRIVALS_DAILY_SQL),
    ],
)
def test_upserted_windows_survive_restarts(spark, sf01, scratch, runner, sql):
    staged = _feed(spark, sf01, scratch)
    feed = f"{scratch}/feed"
    for upto in (2, 4):
        _deliver(spark, staged, feed, upto)
        result = runner(spark, feed, f"{scratch}/t", f"{scratch}/ckpt", max_files_per_trigger=1)
    assert _table_rows(result) == _expected(sf01, sql)


def test_approx_distinct_bounds(spark, sf01, scratch):
    staged = _feed(spark, sf01, scratch)
    feed = f"{scratch}/feed"
    for upto in (1, 4):
        _deliver(spark, staged, feed, upto)
        est = intake.approx_distinct_items_by_feed_day(spark, feed, f"{scratch}/t", f"{scratch}/ckpt")
    exact = run_sql(
        sf01,
        "SELECT CAST(published_at AT TIME ZONE 'UTC' AS DATE), feed, count(DISTINCT item_id) FROM new_articles GROUP BY 1, 2",
    )
    want = {(d, f): n for d, f, n in exact}
    got = {(r.event_date, r.feed): r.est_items for r in est.collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_review_coverage_with_late_reviews(spark, sf01, scratch):
    subs = _feed(spark, sf01, scratch)
    revs = _feed(spark, sf01, scratch, table="editor_reviews", order="reviewed_at", parts=3)
    sub_dir, rev_dir = f"{scratch}/subs", f"{scratch}/revs"
    # Reviews arrive ahead of some of their submissions, then the rest of both.
    _deliver(spark, revs, rev_dir, 2)
    _deliver(spark, subs, sub_dir, 1)
    for _ in range(2):
        result = coverage.review_coverage_by_feed(spark, sub_dir, rev_dir, f"{scratch}/status", f"{scratch}/ckpt")
        _deliver(spark, subs, sub_dir, 4)
        _deliver(spark, revs, rev_dir, 3)
    result = coverage.review_coverage_by_feed(spark, sub_dir, rev_dir, f"{scratch}/status", f"{scratch}/ckpt")
    assert _table_rows(result) == _expected(sf01, coverage.STREAM_REVIEW_COVERAGE_BY_FEED_SQL)
    kept = KeyedTable(spark, f"{scratch}/status/by_feed", ["feed"]).read()
    assert _table_rows(kept) == _table_rows(result)


def test_stream_classification_equals_batch_scoring(spark, sf01, scratch):
    fitted = analysis.fitted_classifier(spark, sf01)
    staged = _feed(spark, sf01, scratch)
    feed = f"{scratch}/feed"
    for upto in (2, 4):
        _deliver(spark, staged, feed, upto)
        streamed = classify.classify_submissions(
            spark, feed, analysis.model_path(spark, sf01), fitted.labels, f"{scratch}/preds", f"{scratch}/ckpt"
        )
    batch = analysis.score_submissions(fitted, spark.read.parquet(f"{sf01}/new_articles.parquet"))
    got = {r.item_id: (r.predicted_category, round(r.confidence, 9)) for r in streamed.collect()}
    want = {r.item_id: (r.predicted_category, round(r.confidence, 9)) for r in batch.collect()}
    assert got == want
    assert streamed.count() == len(got)


def test_table_may_be_a_folder_of_part_files(spark, sf01, scratch):
    whole = spark.read.parquet(f"{sf01}/new_articles.parquet")
    whole.repartition(3).write.parquet(f"{scratch}/new_articles.parquet")
    args = (f"{scratch}/landed", f"{scratch}/checkpoint")
    landed = intake.land_submissions(spark, scratch, *args, pattern="new_articles.parquet")
    assert landed.count() == whole.select("item_id").distinct().count()
    more = whole.limit(1).selectExpr("-1L as item_id", *[c for c in whole.columns if c != "item_id"])
    more.select(*whole.columns).write.mode("append").parquet(f"{scratch}/new_articles.parquet")
    again = intake.land_submissions(spark, scratch, *args, pattern="new_articles.parquet")
    assert again.where("item_id = -1").count() == 1
