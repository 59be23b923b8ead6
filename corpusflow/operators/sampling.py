"""Reproducible samples and train-test splits.

Both depend only on a seed and each row's key through a seeded MD5 hash, not
on Spark's random generator, so results do not change with partitioning, row
order or the other rows. Spark's ``randomSplit`` and ``sampleBy`` depend on
partitioning or give approximate sizes, so they are not used.

Grouping by "identical cleaned text" uses a SHA-256 fingerprint of the text,
so the shuffle moves 32-byte keys rather than articles. Group minima are
attached with an aggregate and a join instead of a window, so that a text
repeated across a third of the corpus splits across tasks (adaptive skew-join
handling) instead of landing in one window partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow import session
from corpusflow.functions.hashing import seeded_hash, split_label, text_fingerprint
from corpusflow.operators.clean import with_clean_corpus


def stratified_sample(
    raw: DataFrame,
    *,
    n: int = 40,
    seed: int = 42,
    category_col: str = "category",
    id_col: str = "doc_id",
) -> DataFrame:
    """Exactly ``min(n, group size)`` rows per category value, chosen by seeded hash then id.

    Rows with a null category are left out. The ids are drawn first, from ids
    and categories alone, and at most ``n`` per category and task move,
    however large a category is. Then the rows of the drawn ids are fetched;
    of rows that repeat an id, as many as were drawn.
    """
    spark = raw.sparkSession
    w = Window.partitionBy(category_col).orderBy(seeded_hash(seed, id_col), F.col(id_col))
    ids = raw.where(F.col(category_col).isNotNull()).select(category_col, id_col)
    drawn = ids.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    drawn = drawn.groupBy(F.col(category_col).alias("_category"), F.col(id_col).alias("_id")).agg(F.count("*").alias("_drawn"))
    drawn = session.materialize(drawn, f"{session.run_folder(spark)}/drawn_ids/{uuid.uuid4().hex}")
    rows = raw.join(drawn, (F.col(category_col) == F.col("_category")) & F.col(id_col).eqNullSafe(F.col("_id")))
    same_id = Window.partitionBy("_category", "_id").orderBy(F.xxhash64(*raw.columns))
    return rows.withColumn("_copy", F.row_number().over(same_id)).where("_copy <= _drawn").select(*raw.columns)


BUILD_CATEGORY_SAMPLE_SQL = """
WITH h AS (
  SELECT *, ('0x' || substr(md5('42:' || doc_id::VARCHAR), 1, 8))::BIGINT AS h FROM articles
  WHERE category IS NOT NULL
)
SELECT doc_id, title, summary, body, category FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY h, doc_id) AS rk FROM h
) WHERE rk <= 40
"""


def sample_balance(sample: DataFrame, *, category_col: str = "category") -> DataFrame:
    """Rows per category of a drawn sample, by category name."""
    return sample.groupBy(category_col).agg(F.count(F.lit(1)).alias("rows")).orderBy(category_col)


def clean_sample_balance(sample: DataFrame, clean_sample: DataFrame, *, category_col: str = "category") -> DataFrame:
    """Per category present in the sample: rows drawn and rows left after cleaning (0 when none)."""
    drawn = sample.groupBy(category_col).agg(F.count(F.lit(1)).alias("sampled"))
    kept = clean_sample.groupBy(category_col).agg(F.count(F.lit(1)).alias("clean"))
    return (
        drawn.join(kept, category_col, "left")
        .select(category_col, "sampled", F.coalesce("clean", F.lit(0)).cast("long").alias("clean"))
        .orderBy(category_col)
    )


SAMPLE_BALANCE_SQL = (
    "WITH s AS ("
    + BUILD_CATEGORY_SAMPLE_SQL.strip()
    + ")\nSELECT category, count(*) AS rows FROM s GROUP BY category ORDER BY category"
)

CLEAN_SAMPLE_BALANCE_SQL = (
    "WITH s AS ("
    + BUILD_CATEGORY_SAMPLE_SQL.strip()
    + """),
c AS (SELECT category FROM s
      WHERE title IS NOT NULL AND summary IS NOT NULL AND body IS NOT NULL AND category IS NOT NULL
      GROUP BY title, summary, body, category),
d AS (SELECT category, count(*) AS sampled FROM s GROUP BY category),
k AS (SELECT category, count(*) AS clean FROM c GROUP BY category)
SELECT d.category, d.sampled, coalesce(k.clean, 0)::BIGINT AS clean
FROM d LEFT JOIN k ON d.category = k.category ORDER BY d.category
"""
)


def train_test_split(
    clean: DataFrame, *, seed: int = 42, test_percent: int = 20, id_col: str = "doc_id"
) -> DataFrame:
    """Adds ``split`` = 'test' or 'train' by the seeded hash of ``id_col``; the split is not stratified."""
    return clean.withColumn("split", split_label(seed, id_col, test_percent))


_SQL_SPLIT = "CASE WHEN ('0x' || substr(md5('42:' || {k}::VARCHAR), 1, 8))::BIGINT % 100 >= 80 THEN 'test' ELSE 'train' END"

TRAIN_TEST_SPLIT_SQL = with_clean_corpus(
    f"SELECT doc_id, category, {_SQL_SPLIT.format(k='doc_id')} AS split FROM clean_corpus"
)


def attach_group_min(df: DataFrame, key: str, id_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col`` = the smallest ``id_col`` among rows sharing ``key`` (aggregate, then join back).

    The minima are written first. Both sides of the join then come straight from
    their shuffles, which lets Spark split the partition of a frequent key.
    """
    spark = df.sparkSession
    path = f"{session.run_folder(spark)}/group_min/{uuid.uuid4().hex}"
    mins = session.materialize(df.groupBy(key).agg(F.min(id_col).alias(out_col)), path)
    return df.join(mins, key, "inner")


def leak_free_split(
    clean: DataFrame,
    *,
    seed: int = 42,
    test_percent: int = 20,
    id_col: str = "doc_id",
    text_col: str = "body",
    category_col: str = "category",
) -> DataFrame:
    """Split whole groups of identical cleaned text: ``group_doc_id`` (smallest id of the group) keys the hash."""
    keyed = clean.select(id_col, category_col, text_fingerprint(text_col).alias("_fp"))
    grouped = attach_group_min(keyed, "_fp", id_col, "group_doc_id")
    return grouped.select(
        id_col, category_col, "group_doc_id", split_label(seed, "group_doc_id", test_percent).alias("split")
    )


LEAK_FREE_SPLIT_SQL = with_clean_corpus(
    f"""
WITH g AS (SELECT doc_id, category, min(doc_id) OVER (PARTITION BY body) AS group_doc_id FROM clean_corpus)
SELECT doc_id, category, group_doc_id, {_SQL_SPLIT.format(k='group_doc_id')} AS split FROM g
"""
)


def split_balance(split: DataFrame, *, category_col: str = "category") -> DataFrame:
    """Per category: training rows, test rows and the test share, by category name."""
    return (
        split.groupBy(category_col)
        .agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
        )
        .withColumn("test_share", F.col("test_rows") / (F.col("train_rows") + F.col("test_rows")))
        .orderBy(category_col)
    )


SPLIT_BALANCE_SQL = with_clean_corpus(
    f"""
WITH s AS (SELECT category, {_SQL_SPLIT.format(k='doc_id')} AS split FROM clean_corpus)
SELECT category, count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows,
       count(*) FILTER (WHERE split = 'test') / count(*) AS test_share
FROM s GROUP BY category ORDER BY category
"""
)


def split_leakage_report(
    split: DataFrame, *, text_col: str = "body", category_col: str = "category"
) -> DataFrame:
    """One row: test rows, test rows whose exact cleaned text also occurs in training, same-category leaks, share.

    Two small aggregates over (fingerprint, category) and fingerprint; no join.
    """
    per_cat = (
        split.select(text_fingerprint(text_col).alias("_fp"), category_col, "split")
        .groupBy("_fp", category_col)
        .agg(
            F.count_if(F.col("split") == "train").alias("ntrain"),
            F.count_if(F.col("split") == "test").alias("ntest"),
        )
    )
    per_text = per_cat.groupBy("_fp").agg(
        F.sum("ntrain").alias("ntrain"),
        F.sum("ntest").alias("ntest"),
        F.sum(F.when(F.col("ntrain") > 0, F.col("ntest")).otherwise(0)).alias("same"),
    )
    return per_text.agg(
        F.coalesce(F.sum("ntest"), F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce(F.sum(F.when(F.col("ntrain") > 0, F.col("ntest")).otherwise(0)), F.lit(0))
        .cast("long")
        .alias("leaked_rows"),
        F.coalesce(F.sum("same"), F.lit(0)).cast("long").alias("leaked_same_category"),
    ).withColumn(
        "leak_share",
        F.when(F.col("test_rows") > 0, F.col("leaked_rows") / F.col("test_rows")),
    )


SPLIT_LEAKAGE_REPORT_SQL = with_clean_corpus(
    f"""
WITH s AS (SELECT body, category, {_SQL_SPLIT.format(k='doc_id')} AS split FROM clean_corpus),
t AS (SELECT * FROM s WHERE split = 'test'),
l AS (
  SELECT t.*,
         EXISTS (SELECT 1 FROM s x WHERE x.split = 'train' AND x.body = t.body) AS leaked,
         EXISTS (SELECT 1 FROM s x WHERE x.split = 'train' AND x.body = t.body AND x.category = t.category) AS same
  FROM t
)
SELECT count(*) AS test_rows, count(*) FILTER (WHERE leaked) AS leaked_rows,
       count(*) FILTER (WHERE same) AS leaked_same_category,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE leaked)) / count(*) END AS leak_share
FROM l
"""
)

