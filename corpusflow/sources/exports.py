"""Raw CSV export files held as rows: parsing, validation, landing and incremental ingest.

Each row of the export table is one whole CSV file (``csv_text``). Spark's
CSV reader parses files on storage, not texts in a column, and ``from_csv``
reads single-line records only, so each file is parsed inside the task that
holds it by ``mapInPandas`` with Python's C ``csv`` module. Spark spreads the
files over tasks; every later step (projection, casts, validation, landing)
is DataFrame code.

CSV rules: the first line is the header; fields are comma-separated; a
double-quoted field may hold commas, line breaks and doubled quotes; records
end at LF or CRLF outside quotes. An empty field, quoted or not, is null.
Values keep every character, edge spaces included.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import session

N_FIELDS = 5
OUTPUT_COLUMNS = ("doc_id", "title", "summary", "body", "category", "export_id")

# Stands for a carriage return that ends no record while a file is parsed; no valid text holds it.
_BARE_RETURN = "\udc0d"


def _record_parser(kept: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that turns batches of files into their records, a frame for each file, with the first ``kept`` fields."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for pdf in batches:
            for export_id, text in zip(pdf["export_id"], pdf["csv_text"], strict=True):
                text = re.sub("\r(?!\n)", _BARE_RETURN, text or "")
                records = [r for r in csv.reader(io.StringIO(text, newline="")) if r][1:]
                if not records:
                    continue
                out = {"export_id": export_id, "record_no": range(len(records)), "fields": [len(r) for r in records]}
                for i in range(kept):
                    values = [r[i] if i < len(r) else "" for r in records]
                    out[f"f{i}"] = [v.replace(_BARE_RETURN, "\r") or None for v in values]
                yield pd.DataFrame(out)

    return parse


def parse_export_records(exports: DataFrame, *, kept: int = N_FIELDS) -> DataFrame:
    """One row per CSV record of every export file, before padding or cutting is visible.

    Columns: ``export_id``, ``record_no`` (0-based, after the header),
    ``fields`` (the record's field count) and ``f0``, ``f1`` and so on (the
    first ``kept`` fields, null when empty or missing).
    """
    schema = ", ".join(["export_id long, record_no int, fields int", *[f"f{i} string" for i in range(kept)]])
    return exports.select("export_id", "csv_text").mapInPandas(_record_parser(kept), schema)


def records_to_articles(records: DataFrame) -> DataFrame:
    """Landed article rows: index as a 64-bit integer (null if not one), the four texts and the file id."""
    return records.select(
        F.expr("try_cast(f0 AS BIGINT)").alias("doc_id"),
        F.col("f1").alias("title"),
        F.col("f2").alias("summary"),
        F.col("f3").alias("body"),
        F.col("f4").alias("category"),
        F.col("export_id"),
    )


def parse_exports(exports: DataFrame) -> DataFrame:
    """Every record of every export file as an article row (repeats kept)."""
    return records_to_articles(parse_export_records(exports))


def validate_export_records(exports: DataFrame) -> DataFrame:
    """Records with a wrong field count or an index that begins another record too, with their reasons.

    Each file is parsed once, for its indexes and field counts only. These and
    the repeated indexes are written first, so both sides of the join come
    straight from their shuffles and Spark can split a frequent index.
    """
    spark = exports.sparkSession
    base = f"{session.run_folder(spark)}/record_checks/{uuid.uuid4().hex}"
    records = session.materialize(parse_export_records(exports, kept=1), f"{base}/records")
    uses = records.where(F.col("f0").isNotNull()).groupBy("f0").agg(F.count(F.lit(1)).alias("uses"))
    repeated = session.materialize(uses.where(F.col("uses") >= 2), f"{base}/repeated")
    tagged = records.join(repeated, "f0", "left").select(
        "export_id",
        F.expr("try_cast(f0 AS BIGINT)").alias("doc_id"),
        F.col("fields").cast("int").alias("fields"),
        F.array_sort(
            F.array_compact(
                F.array(
                    F.when(F.col("fields") < N_FIELDS, F.lit("short")),
                    F.when(F.col("fields") > N_FIELDS, F.lit("long")),
                    F.when(F.col("uses").isNotNull(), F.lit("repeated")),
                )
            )
        ).alias("reasons"),
    )
    return tagged.where(F.size("reasons") > 0)


def land_exports(spark: SparkSession, exports: DataFrame, target: str, *, force: bool = False) -> DataFrame:
    """Parse every export into the Parquet table ``target``; an existing complete target is kept unless forced."""
    if force or not session.path_exists(spark, f"{target.rstrip('/')}/_SUCCESS"):
        parse_exports(exports).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def committed_batches(spark: SparkSession, target: str) -> list[int]:
    """Numbers of the batches under ``target`` whose ledger entry is complete."""
    ledger = f"{target}/_ledger"
    return sorted(
        int(name.split("=", 1)[1])
        for name in session.list_dirs(spark, ledger)
        if name.startswith("batch=") and session.path_exists(spark, f"{ledger}/{name}/_SUCCESS")
    )


def landed_export_ids(spark: SparkSession, target: str) -> DataFrame:
    """``(export_id, batch)`` of every file landed by committed runs of :func:`ingest_new_exports`."""
    batches = committed_batches(spark, target)
    if not batches:
        return spark.createDataFrame([], "export_id long, batch int")
    return spark.read.parquet(*[f"{target}/_ledger/batch={b}" for b in batches]).select(
        "export_id", "batch"
    )


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The incrementally landed table: data of committed batches only."""
    batches = committed_batches(spark, target)
    if not batches:
        return spark.createDataFrame([], ", ".join(
            f"{c} {'bigint' if c in ('doc_id', 'export_id') else 'string'}" for c in OUTPUT_COLUMNS
        ))
    return spark.read.parquet(*[f"{target}/data/batch={b}" for b in batches]).select(*OUTPUT_COLUMNS)


def ingest_new_exports(spark: SparkSession, exports: DataFrame, target: str) -> DataFrame:
    """Land the export files not landed before as one new batch; return the whole landed table.

    A batch commits in two steps: its rows are written to
    ``target/data/batch=N`` (Spark's committer makes that folder appear whole),
    then the batch's file ids are written to ``target/_ledger/batch=N``. Only
    batches with a complete ledger entry count, so a run that stops before its ledger
    write leaves nothing visible, and its files are picked up again by the
    next run, which overwrites the half-written folder. Files already in the
    ledger are never landed again.
    """
    done = landed_export_ids(spark, target).select("export_id")
    pending = exports.join(done, "export_id", "left_anti")
    staged_ids = pending.select("export_id").distinct()
    batch = (max(committed_batches(spark, target)) + 1) if committed_batches(spark, target) else 0
    ids_path = f"{target}/_staging/batch={batch}"
    staged_ids.write.mode("overwrite").parquet(ids_path)
    ids = spark.read.parquet(ids_path)
    if ids.limit(1).count() == 0:
        return read_ingested(spark, target)
    todo = exports.join(ids, "export_id", "left_semi")
    parse_exports(todo).write.mode("overwrite").parquet(f"{target}/data/batch={batch}")
    ids.withColumn("batch", F.lit(batch)).write.mode("overwrite").parquet(f"{target}/_ledger/batch={batch}")
    return read_ingested(spark, target)


def land_named_table(
    spark: SparkSession, df: DataFrame, name: str, location: str, *, force: bool = False, drop: tuple[str, ...] = ()
) -> DataFrame:
    """Save ``df`` (without the ``drop`` columns) as the catalog table ``name`` stored at ``location``.

    When the table already exists it is left unchanged unless ``force`` is set.
    The data lives at ``location`` (a shared folder), not in a local warehouse,
    and decides whether the table exists: a new application, whose catalog
    may be empty, registers it again.
    """
    landed = session.path_exists(spark, f"{location.rstrip('/')}/_SUCCESS")
    if landed and not force:
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=location, source="parquet")
    else:
        df.drop(*drop).write.mode("overwrite").option("path", location).format("parquet").saveAsTable(name)
    return spark.table(name)
