"""Cleaning operators: known cases, laws on the odd tables, and DuckDB at sf0.01."""

from __future__ import annotations

import pytest
from support import articles_frame, same_rows

from corpusflow import jobs
from corpusflow.operators import clean, feeds


def test_scrub_cleans_the_body_only_and_keeps_what_differs(spark):
    # Made-up rows.
    harbour = ("Le Café", "Ça va?", "Quay <a\nhref='x'>9</a>:\tthe Café's  open", "travel")
    df = articles_frame(
        spark,
        [
            (31, *harbour),
            (12, *harbour),
            (13, *harbour[:3], None),
            (14, *harbour[:3], "travel "),
            (15, "", "", "<br/>&amp;", "food"),
            (16, "Le Café", "Ça va?", "1 < 2 and 3 > 2", "food"),
        ],
    )
    body = "quay 9\tthe cafs  open"
    assert sorted(tuple(r) for r in clean.scrub(df).collect()) == [
        (12, "Le Café", "Ça va?", body, "travel"),
        (14, "Le Café", "Ça va?", body, "travel "),
        (15, "", "", "amp", "food"),
        (16, "Le Café", "Ça va?", "1  2", "food"),
    ]


def test_label_variants(spark):
    df = articles_frame(
        spark, [(1, "t", "s", "b", "Sports"), (2, "t", "s", "b", "medicine "), (3, "t", "s", "b", "sports"), (4, "t", "s", "b", "nope")]
    )
    got = sorted(tuple(r) for r in clean.category_label_variants(df).collect())
    assert got == [("Sports", "sports", 1), ("medicine ", "medicine", 1)]


def test_drop_index_column(spark):
    df = spark.createDataFrame([("0", "t")], "_c0 string, title string")
    assert clean.drop_index_column(df).columns == ["title"]
    assert clean.drop_index_column(clean.drop_index_column(df)).columns == ["title"]


def test_dedup_counts_copies_and_keeps_nulls(spark):
    df = articles_frame(spark, [(3, None, "s", "b", "c"), (1, None, "s", "b", "c"), (2, "t", "s", "b", "c")])
    rows = sorted(tuple(r) for r in clean.dedup_exact(df).collect())
    assert rows == [(1, None, "s", "b", "c", 2), (2, "t", "s", "b", "c", 1)]


def test_laws_on_odd_tables(spark, odd):
    raw = spark.read.parquet(f"{odd}/articles.parquet")
    counts = clean.corpus_row_counts(raw).first()
    assert counts.clean_rows <= counts.distinct_rows <= counts.raw_rows == raw.count()
    assert clean.dedup_exact(raw).agg({"copies": "sum"}).first()[0] == raw.count()
    assert clean.scrub(raw).count() == counts.clean_rows
    loss = clean.cleaning_loss_by_category(raw).collect()
    assert sum(r.raw_rows for r in loss) == counts.raw_rows
    assert sum(r.distinct_rows for r in loss) == counts.distinct_rows
    assert sum(r.clean_rows for r in loss) == counts.clean_rows
    for r in loss:
        assert r.empty_bodies <= r.clean_rows <= r.distinct_rows <= r.raw_rows
        if r.category is None:
            assert r.clean_rows == 0


def test_validation_reasons(spark):
    # Made-up rows with deliberately broken fields.
    df = articles_frame(
        spark,
        [(1, None, "s", "<p>!!</p>", "Sports"), (2, "t", "s", "ok", "sports"), (3, "t", None, None, None)],
    )
    got = {r.doc_id: r.reasons for r in clean.validate_article_records(df).collect()}
    assert got == {
        1: ["empty_body", "null_title", "unknown_category"],
        3: ["null_body", "null_category", "null_summary"],
    }


def test_quarantine_and_passed_tables(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/articles.parquet")
    bad, good = clean.split_valid_records(raw, f"{scratch}/checked")
    assert bad.count() + good.count() == raw.count()
    assert good.columns == raw.columns
    assert sorted(r.doc_id for r in bad.collect()) == sorted(r.doc_id for r in clean.validate_article_records(raw).collect())


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.scrub_corpus, clean.SCRUB_CORPUS_SQL),
        (jobs.dedup_exact, clean.DEDUP_EXACT_SQL),
        (jobs.drop_null_required, clean.DROP_NULL_REQUIRED_SQL),
        (jobs.strip_html, clean.STRIP_HTML_SQL),
        (jobs.strip_special_chars, clean.STRIP_SPECIAL_CHARS_SQL),
        (jobs.lowercase_text, clean.LOWERCASE_TEXT_SQL),
        (jobs.corpus_row_counts, clean.CORPUS_ROW_COUNTS_SQL),
        (jobs.cleaning_loss_by_category, clean.CLEANING_LOSS_BY_CATEGORY_SQL),
        (jobs.most_repeated_articles, clean.MOST_REPEATED_ARTICLES_SQL),
        (jobs.validate_article_records, clean.VALIDATE_ARTICLE_RECORDS_SQL),
        (jobs.cross_category_articles, clean.CROSS_CATEGORY_ARTICLES_SQL),
        (jobs.category_label_variants, clean.CATEGORY_LABEL_VARIANTS_SQL),
        (jobs.near_duplicate_articles, clean.NEAR_DUPLICATE_ARTICLES_SQL),
        (jobs.feed_quality_by_feed, feeds.FEED_QUALITY_BY_FEED_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    assert same_rows(job(spark, tables_dir), tables_dir, sql)
