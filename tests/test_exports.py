"""Export parsing, validation, landing and incremental ingest with stops and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from corpusflow import jobs
from corpusflow.sources import exports

HEADER = ",title,summary,documents,categoria"


def _exports(spark, texts):
    return spark.createDataFrame(
        [(i + 1, f"export-{i + 1:012d}.csv", t) for i, t in enumerate(texts)],
        "export_id long, file_name string, csv_text string",
    ).withColumn("exported_at", F.current_timestamp())


def test_parse_quoting_and_shapes(spark):
    # A made-up export file with deliberately malformed records (cut short, a stray sixth field).
    text = (
        HEADER + "\r\n"
        '1,"A, b","say ""hi""","line one\nline two", sports \r\n'
        '2,,"",x,\r\n'
        "3,T,S\r\n"
        "4,T,S,B,C,x\r\n"
        "NA,T,S,B,NA\r\n"
    )
    rows = exports.parse_exports(_exports(spark, [text])).orderBy("title", "summary").collect()
    got = [tuple(r) for r in rows]
    assert (1, "A, b", 'say "hi"', "line one\nline two", " sports ", 1) in got
    assert (2, None, None, "x", None, 1) in got
    assert (3, "T", "S", None, None, 1) in got
    assert (4, "T", "S", "B", "C", 1) in got
    assert (None, "T", "S", "B", "NA", 1) in got
    flagged = {r.doc_id: (r.fields, r.reasons) for r in exports.validate_export_records(_exports(spark, [text])).collect()}
    assert flagged == {3: (3, ["short"]), 4: (6, ["long"])}


def test_repeated_index_across_files(spark):
    # Made-up files in which one index is used twice.
    a = HEADER + "\n7,t,s,b,c\n8,t,s,b,c\n"
    b = HEADER + "\n7,t,s,b,c\n"
    flagged = sorted((r.export_id, r.doc_id, r.reasons) for r in exports.validate_export_records(_exports(spark, [a, b])).collect())
    assert flagged == [(1, 7, ["repeated"]), (2, 7, ["repeated"])]


def test_parse_agrees_with_spark_csv_reader(spark, sf01, scratch):
    raw = spark.read.parquet(f"{sf01}/article_exports.parquet")
    folder = f"{scratch}/files"
    os.makedirs(folder)
    for r in raw.collect():
        with open(f"{folder}/{r.export_id}.csv", "w", newline="") as f:
            f.write(r.csv_text)
    schema = "_c0 string, title string, summary string, documents string, categoria string"
    brute = (
        spark.read.options(header="true", multiLine="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                           ignoreTrailingWhiteSpace="false", mode="PERMISSIVE")
        .schema(schema)
        .csv(folder)
        .select(F.expr("try_cast(_c0 AS BIGINT)"), "title", "summary", "documents", "categoria")
    )
    ours = exports.parse_exports(raw).drop("export_id")
    assert sorted(map(tuple, ours.collect()), key=repr) == sorted(map(tuple, brute.collect()), key=repr)


def test_land_skips_unless_forced(spark, sf01, scratch):
    raw = spark.read.parquet(f"{sf01}/article_exports.parquet")
    first = exports.land_exports(spark, raw, f"{scratch}/t").count()
    exports.land_exports(spark, raw.limit(1), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == first
    exports.land_exports(spark, raw.limit(1), f"{scratch}/t", force=True)
    assert spark.read.parquet(f"{scratch}/t").count() < first


def test_incremental_ingest_survives_stops(spark, sf01, scratch):
    raw = spark.read.parquet(f"{sf01}/article_exports.parquet")
    ids = sorted(r.export_id for r in raw.select("export_id").collect())
    target = f"{scratch}/ingest"
    exports.ingest_new_exports(spark, raw.where(F.col("export_id") == ids[0]), target)
    # A run that stopped after writing its data but before its ledger entry.
    exports.parse_exports(raw.where(F.col("export_id") == ids[1])).write.parquet(f"{target}/data/batch=1")
    exports.ingest_new_exports(spark, raw, target)
    again = exports.ingest_new_exports(spark, raw, target)
    expected = exports.parse_exports(raw)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_ingest_job_equals_landing_job(spark, sf01):
    a = jobs.ingest_exports_incremental(spark, sf01)
    b = jobs.ingest_article_exports(spark, sf01)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_record_is_landed(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    landed = jobs.ingest_article_exports(spark, tables_dir)
    flagged = jobs.validate_export_records(spark, tables_dir)
    raw = spark.read.parquet(f"{tables_dir}/article_exports.parquet")
    lines = raw.select(F.size(F.split("csv_text", "\n")).alias("n")).agg(F.sum("n")).first()[0]
    assert 0 < landed.count() < lines
    assert flagged.where("fields = 5 AND NOT array_contains(reasons, 'repeated')").count() == 0


def test_named_table_skips_unless_forced(spark, sf01, scratch):
    raw = spark.read.parquet(f"{sf01}/article_exports.parquet")
    parsed = exports.parse_exports(raw)
    name = "landed_articles_test_" + os.path.basename(scratch).replace("-", "_")
    first = exports.land_named_table(spark, parsed, name, f"{scratch}/named", drop=("doc_id",))
    assert "doc_id" not in first.columns
    want = sorted(map(tuple, parsed.drop("doc_id").collect()), key=repr)
    assert sorted(map(tuple, first.collect()), key=repr) == want
    exports.land_named_table(spark, parsed.limit(1), name, f"{scratch}/named", drop=("doc_id",))
    assert spark.table(name).count() == len(want)
    exports.land_named_table(spark, parsed.limit(1), name, f"{scratch}/named", drop=("doc_id",), force=True)
    assert spark.table(name).count() == 1


def test_bare_carriage_returns_end_no_record(spark):
    # A made-up export file with carriage returns inside an unquoted and a quoted field.
    text = HEADER + '\r\n1,a\rb,"c\rd\r\ne",f,g\r\n2,t,s,b,c\r\n'
    rows = exports.parse_exports(_exports(spark, [text])).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, "a\rb", "c\rd\r\ne", "f", "g", 1), (2, "t", "s", "b", "c", 1)]


def test_files_without_records_give_none(spark):
    assert exports.parse_exports(_exports(spark, [None, "", HEADER, HEADER + "\n"])).count() == 0
