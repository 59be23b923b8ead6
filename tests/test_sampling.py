"""Samples and splits: exact sizes, independence from partitioning, and DuckDB at sf0.01."""

from __future__ import annotations

import pytest
from support import articles_frame, same_rows
from pyspark.sql import functions as F

from corpusflow import jobs, tables
from corpusflow.operators import clean, sampling
from corpusflow.sources import csvfiles


def test_sample_sizes(spark):
    rows = [(i, f"t{i}", "s", "b", "alpha") for i in range(5)] + [(10 + i, f"t{i}", "s", "b", "beta") for i in range(3)]
    rows.append((99, "t", "s", "b", None))
    sample = sampling.stratified_sample(articles_frame(spark, rows), n=2, seed=1)
    got = {r.category: r["rows"] for r in sampling.sample_balance(sample).collect()}
    assert got == {"alpha": 2, "beta": 2}


def test_sample_and_split_ignore_partitioning(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/articles.parquet")
    a = sorted(r.doc_id for r in sampling.stratified_sample(raw).collect())
    b = sorted(r.doc_id for r in sampling.stratified_sample(raw.repartition(7, "title")).collect())
    assert a == b
    clean = tables.clean_corpus(spark, sf01)
    s1 = {(r.doc_id, r.split) for r in sampling.train_test_split(clean).collect()}
    s2 = {(r.doc_id, r.split) for r in sampling.train_test_split(clean.repartition(5).orderBy(F.rand(3))).collect()}
    assert s1 == s2
    other = {(r.doc_id, r.split) for r in sampling.train_test_split(clean, seed=7).collect()}
    assert other != s1


def test_leak_free_split_keeps_copies_together(spark, sf01):
    clean = tables.clean_corpus(spark, sf01)
    split = sampling.leak_free_split(clean).join(clean.select("doc_id", "body"), "doc_id")
    per_body = split.groupBy("body").agg(F.countDistinct("split").alias("sides"))
    assert per_body.where("sides > 1").count() == 0


def test_sample_csv_round_trip(spark, sf01, scratch):
    sample = csvfiles.write_sample(spark, f"{sf01}/articles.parquet", scratch)
    back = csvfiles.read_articles_csv(spark, f"{scratch}/csv")
    cols = ["title", "summary", "body", "category"]
    assert sorted(map(tuple, back.select(cols).collect()), key=repr) == sorted(
        map(tuple, sample.select(cols).collect()), key=repr
    )
    lines = spark.read.text(f"{scratch}/csv").first()[0]
    assert lines == "title,summary,documents,categoria"


def test_sample_missing_source(spark, scratch):
    with pytest.raises(FileNotFoundError):
        csvfiles.write_sample(spark, f"{scratch}/missing.parquet", f"{scratch}/out")


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.build_category_sample, sampling.BUILD_CATEGORY_SAMPLE_SQL),
        (jobs.clean_sample_balance, sampling.CLEAN_SAMPLE_BALANCE_SQL),
        (jobs.train_test_split, sampling.TRAIN_TEST_SPLIT_SQL),
        (jobs.leak_free_split, sampling.LEAK_FREE_SPLIT_SQL),
        (jobs.split_balance, sampling.SPLIT_BALANCE_SQL),
        (jobs.split_leakage_report, sampling.SPLIT_LEAKAGE_REPORT_SQL),
        (jobs.sample_balance, sampling.SAMPLE_BALANCE_SQL),
        (jobs.csv_multiline_scan, csvfiles.CSV_MULTILINE_SCAN_SQL),
        (jobs.csv_sink, clean.CSV_SINK_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    assert same_rows(job(spark, tables_dir), tables_dir, sql)


def test_sample_draws_exactly_n_rows_of_repeated_and_missing_ids(spark):
    rows = [(7, f"t{i}", "s", "b", "alpha") for i in range(5)] + [(None, f"t{i}", "s", "b", "beta") for i in range(3)]
    sample = sampling.stratified_sample(articles_frame(spark, rows), n=2)
    assert {r.category: r["rows"] for r in sampling.sample_balance(sample).collect()} == {"alpha": 2, "beta": 2}


def test_sample_csv_is_sorted_by_category(spark, sf01, scratch):
    csvfiles.write_sample(spark, f"{sf01}/articles.parquet", scratch)
    found = [r.category for r in csvfiles.read_articles_csv(spark, f"{scratch}/csv").collect()]
    assert len(set(found)) > 10 and found == sorted(found)
