"""The keyed upsert table and the labelled corpus: any batch order and replays give one result."""

from __future__ import annotations

import itertools

import pytest
from support import same_rows
from pyspark.sql import functions as F

from corpusflow.plans import labelled
from corpusflow.sources.keyed_table import KeyedTable


@pytest.mark.parametrize("compact_every", [0, 2])
def test_latest_order_wins_in_any_order(spark, scratch, compact_every):
    batches = [
        spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k long, v string, t long"),
        spark.createDataFrame([(1, "c", 3)], "k long, v string, t long"),
        spark.createDataFrame([(1, "old", 2), (3, "d", 1)], "k long, v string, t long"),
    ]
    results = set()
    for n, order in enumerate(itertools.permutations(range(3))):
        table = KeyedTable(spark, f"{scratch}/t{n}", ["k"], ["t"], compact_every=compact_every)
        for bid, i in enumerate(order):
            table.upsert(batches[i], bid)
        table.upsert(batches[order[0]], 10)  # a replayed batch
        results.add(tuple(sorted(tuple(r) for r in table.read().collect())))
    assert results == {((1, "c", 3), (2, "b", 1), (3, "d", 1))}


def test_merge_reviews_in_batches_matches_duckdb(spark, sf01, scratch):
    news = spark.read.parquet(f"{sf01}/new_articles.parquet")
    reviews = spark.read.parquet(f"{sf01}/editor_reviews.parquet")
    halves = [reviews.where(F.col("review_id") % 2 == k) for k in (0, 1)]
    path = f"{scratch}/labelled"
    labelled.merge_reviews(spark, news, halves[1], path, 0)
    labelled.merge_reviews(spark, news, halves[0], path, 1)
    result = labelled.merge_reviews(spark, news, halves[1], path, 2)
    assert same_rows(result, sf01, labelled.MERGE_REVIEWED_ARTICLES_SQL)


def test_snapshot_then_later_batches(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/s", ["k"], compact_every=3)
    for b in range(7):
        table.upsert(spark.createDataFrame([(b % 2, f"v{b}"), (10 + b, "x")], "k long, v string"), b)
    assert table.snapshot_ids() == [2, 5]
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [(0, "v6"), (1, "v5")] + [(10 + b, "x") for b in range(7)]
    before = sorted(tuple(r) for r in table.read(before=4).collect())
    assert before == [(0, "v2"), (1, "v3")] + [(10 + b, "x") for b in range(4)]


def test_half_written_batch_does_not_count(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"], order_cols=["v"])
    table.upsert(spark.createDataFrame([(1, 1)], "k bigint, v bigint"), 0)
    spark.createDataFrame([(1, 9)], "k bigint, v bigint").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{scratch}/t/updates/batch=1")
    assert table.batch_ids() == [0]
    assert [tuple(r) for r in table.read().collect()] == [(1, 1)]
