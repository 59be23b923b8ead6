"""Approximate profiles with bounded memory per group, for corpora too large for exact counting.

Each report is one aggregate over mergeable sketches, so partial sketches are
built in every task and only sketches cross the shuffle:

* top terms: Spark's ``approx_top_k`` (a frequent-items sketch tracking
  ``max_items`` counters; estimate error at most about ``3.5 / max_items`` of
  the category's token total);
* distinct tokens: a HyperLogLog sketch (``hll_sketch_agg``) with ``2^lg_k``
  registers, exact for small counts;
* length percentiles: ``percentile_approx`` with a rank error of at most
  ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.stopwords import report_stop_words
from corpusflow.functions.text import tokenize
from corpusflow.operators.profile import token_rows


def approx_top_terms_by_category(
    clean: DataFrame,
    *,
    top_k: int = 50,
    max_items: int = 10_000,
    min_count: int = 2,
    category_col: str = "category",
    text_col: str = "body",
) -> DataFrame:
    """Up to ``top_k`` terms per category with estimated occurrence counts, ranked by estimate then token."""
    rows = token_rows(clean, report_stop_words(), category_col=category_col, text_col=text_col)
    sketches = rows.groupBy(category_col).agg(
        F.expr(f"approx_top_k(token, {int(top_k)}, {int(max_items)})").alias("top")
    )
    items = sketches.select(category_col, F.explode("top").alias("t")).select(
        category_col, F.col("t.item").alias("token"), F.col("t.count").cast("long").alias("est_count")
    )
    # At most top_k rows per category reach this window.
    w = Window.partitionBy(category_col).orderBy(F.desc("est_count"), F.asc("token"))
    return items.where(F.col("est_count") >= min_count).withColumn("rank", F.row_number().over(w))


def approx_distinct_terms_by_category(
    clean: DataFrame, *, lg_k: int = 14, category_col: str = "category", text_col: str = "body"
) -> DataFrame:
    """Estimated distinct tokens per category (stop words kept); 0 for a category without tokens."""
    rows = clean.select(category_col, F.explode_outer(tokenize(text_col)).alias("token"))
    return rows.groupBy(category_col).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("token", lg_k)), F.lit(0)).cast("long").alias(
            "est_distinct_tokens"
        )
    )


def approx_length_percentiles_by_category(
    clean: DataFrame, *, accuracy: int = 10_000, category_col: str = "category", text_col: str = "body"
) -> DataFrame:
    """Per category: rows and approximate median, 90th and 99th percentile of body length in characters."""
    pct = F.percentile_approx(F.length(text_col), [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy(category_col)
        .agg(F.count(F.lit(1)).alias("articles"), pct.alias("p"))
        .select(
            category_col,
            "articles",
            F.col("p")[0].cast("int").alias("p50"),
            F.col("p")[1].cast("int").alias("p90"),
            F.col("p")[2].cast("int").alias("p99"),
        )
    )
