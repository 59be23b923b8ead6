"""Headed CSV files on storage: the multi-line reader and the sample writer.

The reader takes a file or folder of headed CSV files whose quoted fields may
hold line breaks and doubled quotes. Multi-line CSV files cannot be split, so
each file is one task: land CSV to Parquet once and work from there.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import session
from corpusflow.operators import sampling

log = logging.getLogger(__name__)

# Column names of the CSV layout and the names used in the library.
CSV_TO_ARTICLE = {"title": "title", "summary": "summary", "documents": "body", "categoria": "category"}
ARTICLE_TO_CSV = {v: k for k, v in CSV_TO_ARTICLE.items()}

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read headed, multi-line CSV as strings (or with ``schema``); empty fields become null."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_articles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an article CSV (``[index,]title,summary,documents,categoria``) into the library's column names."""
    df = read_csv(spark, path)
    if "_c0" in df.columns:
        df = df.drop("_c0")
    return df.select(*[F.col(c).alias(CSV_TO_ARTICLE[c]) for c in CSV_TO_ARTICLE if c in df.columns])


def write_articles_csv(df: DataFrame, path: str, *, sort_col: str = "category", single_file: bool = False) -> None:
    """Write article rows as headed CSV without the index column, sorted by ``sort_col``; overwrites.

    The sort is a range-partitioned sort, so the part files are in order.
    Ties are broken by a 64-bit hash of the texts rather than the texts
    themselves: the sort stays cheap, and a category holding a large share of
    the rows still splits across partitions. ``single_file`` gathers the rows
    into one file and is meant for bounded outputs such as samples only.
    """
    out = df.select(*[F.col(c).alias(ARTICLE_TO_CSV[c]) for c in ("title", "summary", "body", "category")])
    order = [F.col(ARTICLE_TO_CSV[sort_col]), F.xxhash64(*[F.col(c) for c in out.columns])]
    ordered = out.repartition(1).sortWithinPartitions(*order) if single_file else out.orderBy(*order)
    ordered.write.mode("overwrite").options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"}).csv(path)


def write_sample(
    spark: SparkSession, src: str, dest: str, *, n: int = 40, seed: int = 42
) -> DataFrame:
    """Draw the stratified sample of the article table at ``src`` and write it as CSV under ``dest``.

    Fails with ``FileNotFoundError`` (writing nothing) when ``src`` is missing.
    The drawn rows are kept as Parquet at ``dest/rows`` and returned; the CSV
    is ``dest/csv``; rows per category are written to ``dest/balance``.
    """
    if not session.path_exists(spark, src):
        raise FileNotFoundError(f"article table not found: {src}")
    sample = session.materialize(
        sampling.stratified_sample(spark.read.parquet(src), n=n, seed=seed), f"{dest}/rows"
    )
    write_articles_csv(sample, f"{dest}/csv", single_file=True)
    session.materialize(sampling.sample_balance(sample), f"{dest}/balance")
    log.info("sample written to %s", dest)
    return sample


# DuckDB SQL of the rows the CSV round trip reads back: the drawn sample without ids, where an empty
# string comes back as null (the reader reads every empty field as missing).
SQL_READ_BACK = "nullif(title, '') AS title, nullif(summary, '') AS summary, nullif(body, '') AS body, nullif(category, '') AS category"

CSV_MULTILINE_SCAN_SQL = "WITH s AS (" + sampling.BUILD_CATEGORY_SAMPLE_SQL.strip() + f")\nSELECT {SQL_READ_BACK} FROM s"
