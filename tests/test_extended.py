import csv
import io
import os
import re
import subprocess
import sys

from corpusflow import jobs
from corpusflow.operators.clean import scrub
from corpusflow.sources import extended
from tests.support import rows_of

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def clean_text(body: str) -> str:
    return re.sub(r"[^a-zA-Z0-9 \t\n\x0b\f\r]", "", re.sub(r"<[^>]+>", "", body)).lower()


def expected(articles: list, files: list) -> list[tuple]:
    """The corpus worked out one record at a time."""
    held: dict[tuple, tuple] = {}
    for r in articles:
        key = (r["title"], r["summary"], r["body"], r["category"])
        if None not in key:
            held[key] = (min(r["doc_id"], held.get(key, (r["doc_id"],))[0]), None)
    for file in sorted(files, key=lambda r: r["export_id"]):
        for record in list(csv.reader(io.StringIO(file["csv_text"], newline="")))[1:]:
            values = [v or None for v in [*record, "", "", "", ""][:5]]
            key, doc_id = tuple(values[1:]), int(values[0]) if values[0] else None
            if None in key or key in held and held[key][1] != file["export_id"]:
                continue
            before = held.get(key, (None,))[0]
            held[key] = (min((x for x in (before, doc_id) if x is not None), default=None), file["export_id"])
    return [(i, title, summary, clean_text(body), category, e) for (title, summary, body, category), (i, e) in held.items()]


def test_corpus_is_the_same_after_one_run_and_after_many_with_a_stop(spark, data_root, scratch):
    articles, files = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("articles", "article_exports"))
    want = sorted(expected(articles.collect(), files.collect()), key=repr)
    once = extended.extend_clean_corpus(spark, articles, files, f"{scratch}/once")
    assert rows_of(once) == want and once.columns == ["doc_id", "title", "summary", "body", "category", "export_id"]
    assert rows_of(once.where("export_id is null").drop("export_id")) == rows_of(scrub(articles))
    ids = sorted(r["export_id"] for r in files.select("export_id").collect())
    many = f"{scratch}/many"
    extended.extend_clean_corpus(spark, articles, files.where("false"), many)
    extended.extend_clean_corpus(spark, articles, files.where(files.export_id <= ids[0]), many)
    # A run that stopped after writing its rows, before its ledger entry.
    once.withColumn("fingerprint", once.body).write.parquet(f"{many}/data/batch=2")
    assert rows_of(extended.extend_clean_corpus(spark, articles, files, many)) == want
    assert rows_of(extended.extend_clean_corpus(spark, articles, files, many)) == want
    assert len(os.listdir(f"{many}/_ledger")) == 3


def test_null_ids_and_empty_tables(spark, scratch):
    articles = spark.createDataFrame([], "doc_id bigint, title string, summary string, body string, category string")
    text = ",title,summary,documents,categoria\n,T,S,<b>B!</b>,c\n7,T,S,<b>B!</b>,c\n5,T,S,<b>B!</b>,c\n,U,S,B,c\n3,,S,B,c\n"
    files = spark.createDataFrame([(2, text), (1, ""), (3, text)], "export_id bigint, csv_text string")
    assert extended.extend_clean_corpus(spark, articles, files.where("false"), scratch).collect() == []
    found = extended.extend_clean_corpus(spark, articles, files, scratch)
    assert rows_of(found) == sorted([(5, "T", "S", "b", "c", 2), (None, "U", "S", "b", "c", 2)], key=repr)


APPLICATION = """
import sys
from pyspark.sql import SparkSession
from corpusflow import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).config("spark.sql.warehouse.dir", sys.argv[2] + "/warehouse").getOrCreate())
for job in (jobs.table_ingest, jobs.refresh_clean_corpus, jobs.ingest_exports_incremental):
    found = job(spark, sys.argv[1])
    print("found", job.__name__, found.count(), sorted(found.inputFiles()))
"""


def test_another_application_finds_what_the_first_one_landed(data_root, scratch):
    run = lambda: subprocess.run(
        [sys.executable, "-c", APPLICATION, f"{data_root}/sf0.001", scratch], cwd=scratch, text=True, capture_output=True,
        check=True, env=os.environ | {"PYTHONPATH": REPO},
    ).stdout.split("found")[1:]
    first = run()
    assert len(first) == 3 and run() == first


def test_forced_ingest_replaces_the_table(spark, data_root):
    before = jobs.table_ingest(spark, f"{data_root}/sf0.001")
    files, rows = sorted(before.inputFiles()), before.count()
    assert sorted(jobs.table_ingest(spark, f"{data_root}/sf0.001").inputFiles()) == files
    again = jobs.table_ingest(spark, f"{data_root}/sf0.001", force=True)
    assert again.count() == rows and sorted(again.inputFiles()) != files
