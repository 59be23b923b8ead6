"""Reading the input tables and landing derived ones.

Input tables are Parquet, one folder or file per table under a tables folder:
``<tables_dir>/<name>.parquet``. Derived tables (the clean corpus, landed
exports, models) are written once per application under the shared folder of
:mod:`corpusflow.session` and read back, which cuts lineage and lets later
jobs reuse them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from corpusflow import session
from corpusflow.operators.clean import scrub

log = logging.getLogger(__name__)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_landed(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table at ``path`` was written completely (its ``_SUCCESS`` marker exists)."""
    return session.path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def land_once(spark: SparkSession, df_builder, path: str, *, force: bool = False) -> DataFrame:
    """Write ``df_builder()`` at ``path`` unless a complete table is there; return the table read back."""
    if force or not is_landed(spark, path):
        df_builder().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_corpus(spark: SparkSession, tables_dir: str, *, force: bool = False) -> DataFrame:
    """The clean corpus of ``articles``, landed once per application and source version."""
    src = table_path(tables_dir, "articles")
    path = session.derived_path(spark, "clean_corpus", src)
    return land_once(spark, lambda: scrub(spark.read.parquet(src)), path, force=force)


def land_clean_corpus(spark: SparkSession, tables_dir: str, target: str, *, force: bool = False) -> DataFrame:
    """Clean ``articles`` into ``target`` (skipped when it exists unless forced); report raw and clean counts.

    The counts are logged and written as a one-row table at ``<target>_counts``.
    """
    src = table_path(tables_dir, "articles")
    clean = land_once(spark, lambda: scrub(spark.read.parquet(src)), target, force=force)
    raw_rows = spark.read.parquet(src).count()
    clean_rows = clean.count()
    log.info("clean corpus at %s: %d raw rows, %d clean rows", target, raw_rows, clean_rows)
    spark.createDataFrame([(raw_rows, clean_rows)], "raw_rows bigint, clean_rows bigint").write.mode(
        "overwrite"
    ).parquet(f"{target.rstrip('/')}_counts")
    return clean
