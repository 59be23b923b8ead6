"""A clean corpus that new export files extend, run after run.

The corpus is a table of batches. The first holds the cleaned articles, each
later one what a run's new files added. Every row carries the fingerprint of its
raw texts, so a run tells new articles from held ones by reading one short
column, and rows and fingerprints can't get out of step.

A batch counts once its file ids are in the ledger, which is written last: a run
that stops before leaves nothing visible, and the next one takes the same files
again. Repeating a run adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import session
from corpusflow.functions.hashing import text_fingerprint
from corpusflow.functions.text import clean_body
from corpusflow.operators.clean import REQUIRED_COLUMNS, drop_null_required
from corpusflow.sources import exports as csv_exports


def _distinct_articles(records: DataFrame) -> DataFrame:
    """One clean row per distinct complete article of ``records``, from its first file and with its smallest id there."""
    # A file's null ids come after its others.
    origin = F.min(F.struct("export_id", F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("origin")
    found = drop_null_required(records).groupBy(*REQUIRED_COLUMNS).agg(origin)
    texts = [clean_body("body").alias("body") if c == "body" else F.col(c) for c in REQUIRED_COLUMNS]
    return found.select("origin.doc_id", *texts, "origin.export_id", text_fingerprint(*REQUIRED_COLUMNS).alias("fingerprint"))


def _commit(rows: DataFrame, export_ids: DataFrame, target: str, batch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{target}/data/batch={batch}")
    export_ids.select("export_id", F.lit(batch).alias("batch")).write.mode("overwrite").parquet(f"{target}/_ledger/batch={batch}")


def _held(spark: SparkSession, target: str) -> DataFrame:
    batches = csv_exports.committed_batches(spark, target)
    return spark.read.parquet(*[f"{target}/data/batch={b}" for b in batches])


def extend_clean_corpus(spark: SparkSession, articles: DataFrame, exports: DataFrame, target: str) -> DataFrame:
    """Add the articles of export files not read before to the corpus at ``target``; return the whole corpus.

    The first run begins with the clean corpus of ``articles``, whose
    ``export_id`` is null. A record is added if it is complete and neither an
    article nor an earlier file has the same raw texts and category.
    """
    if not csv_exports.committed_batches(spark, target):
        own = articles.withColumn("export_id", F.lit(None).cast("long"))
        _commit(_distinct_articles(own), exports.where("false"), target, 0)
    done = csv_exports.landed_export_ids(spark, target).select("export_id")
    pending = exports.join(done, "export_id", "left_anti").select("export_id").distinct()
    # The ids are fixed first: files that arrive meanwhile are for the next run.
    pending = session.materialize(pending, f"{target}/_staging/{uuid.uuid4().hex}")
    if not pending.isEmpty():
        records = csv_exports.parse_exports(exports.join(pending, "export_id", "left_semi"))
        known = _held(spark, target).select("fingerprint")
        added = _distinct_articles(records).join(known, "fingerprint", "left_anti")
        batch = max(csv_exports.committed_batches(spark, target)) + 1
        _commit(added.select(*_held(spark, target).columns), pending, target, batch)
    return _held(spark, target).drop("fingerprint")
