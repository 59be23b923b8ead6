"""Cleaning the raw article table.

The raw table holds one row per exported record: exact repeats under new ids,
nulls, labels with stray case or spaces, and bodies full of markup. Cleaning
runs in a fixed order: collapse exact repeats (on the raw text, category
included), drop rows missing a required field, then rewrite the body only:
strip tags, strip everything but ASCII letters, digits and whitespace, and
lower-case it. Title, summary and category stay raw.

Plans: repeats collapse through one hash aggregate on the four text columns
(partial aggregation map-side removes local copies before the shuffle); the
null filter is pushed below the aggregate by Catalyst; the regexes run after
the shuffle, on the deduplicated rows only. Count-only reports group by a
SHA-256 fingerprint of the texts, so their shuffles carry 32-byte keys instead
of whole articles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.hashing import text_fingerprint
from corpusflow.functions.text import clean_body, cleans_to_blank, lowercase, strip_html, strip_special_chars

ID_COLUMN = "doc_id"
REQUIRED_COLUMNS: tuple[str, ...] = ("title", "summary", "body", "category")

# The 15 category names a label must equal exactly to be valid.
CATEGORIES: tuple[str, ...] = (
    "culture", "economics", "energy", "engineering", "finance", "humanities", "medicine", "pets",
    "politics", "research", "science", "sports", "technology", "trade", "transport",
)

# SQL body rule shared by the DuckDB statements below.
SQL_CLEAN_BODY = (
    "lower(regexp_replace(regexp_replace({c}, '<[^>]+>', '', 'g'), "
    "'[^a-zA-Z0-9 \\t\\n\\x0B\\f\\r]', '', 'g'))"
)


def drop_index_column(df: DataFrame, name: str = "_c0") -> DataFrame:
    """Remove an export index column; does nothing when it is absent."""
    return df.drop(name) if name in df.columns else df


def dedup_exact(
    raw: DataFrame, *, key_cols: Sequence[str] = REQUIRED_COLUMNS, id_col: str = ID_COLUMN
) -> DataFrame:
    """One row per distinct tuple of ``key_cols`` (null equals null) with the smallest id and ``copies``."""
    keys = list(key_cols)
    return raw.groupBy(*keys).agg(F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("copies")).select(
        id_col, *keys, "copies"
    )


DEDUP_EXACT_SQL = """
SELECT min(doc_id) AS doc_id, title, summary, body, category, count(*) AS copies
FROM articles
GROUP BY title, summary, body, category
"""


def drop_null_required(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows with every required column non-null; empty strings count as present."""
    return df.dropna(how="any", subset=list(required))


DROP_NULL_REQUIRED_SQL = """
SELECT doc_id, title, summary, body, category FROM articles
WHERE title IS NOT NULL AND summary IS NOT NULL AND body IS NOT NULL AND category IS NOT NULL
"""


def scrub(
    raw: DataFrame,
    *,
    id_col: str = ID_COLUMN,
    key_cols: Sequence[str] = REQUIRED_COLUMNS,
    clean_cols: Sequence[str] = ("body",),
) -> DataFrame:
    """The clean corpus: repeats collapsed (smallest id kept), incomplete rows dropped, ``clean_cols`` cleaned.

    Output columns are ``id_col`` then ``key_cols`` in order; one row per surviving tuple.
    """
    keys = list(key_cols)
    deduped = drop_null_required(raw.groupBy(*keys).agg(F.min(id_col).alias(id_col)), keys)
    return deduped.select(id_col, *[clean_body(c).alias(c) if c in clean_cols else F.col(c) for c in keys])


SCRUB_CORPUS_SQL = f"""
SELECT min(doc_id) AS doc_id, title, summary, {SQL_CLEAN_BODY.format(c="body")} AS body, category
FROM articles
WHERE title IS NOT NULL AND summary IS NOT NULL AND body IS NOT NULL AND category IS NOT NULL
GROUP BY title, summary, body, category
"""


def with_clean_corpus(sql: str) -> str:
    """Prefix a DuckDB query with the clean corpus as the common table ``clean_corpus``."""
    cte = f"clean_corpus AS ({SCRUB_CORPUS_SQL.strip()})"
    body = sql.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {cte},\n{body[5:]}"
    return f"WITH {cte}\n{body}"


def strip_html_column(raw: DataFrame, *, text_col: str = "body", out_col: str = "body_no_tags") -> DataFrame:
    """Each row's id and its text with tags deleted."""
    return raw.select(ID_COLUMN, strip_html(text_col).alias(out_col))


STRIP_HTML_SQL = "SELECT doc_id, regexp_replace(body, '<[^>]+>', '', 'g') AS body_no_tags FROM articles"


def strip_special_chars_column(
    raw: DataFrame, *, text_col: str = "body", out_col: str = "body_ascii"
) -> DataFrame:
    """Each row's id and its text with everything but ASCII letters, digits and whitespace deleted."""
    return raw.select(ID_COLUMN, strip_special_chars(text_col).alias(out_col))


STRIP_SPECIAL_CHARS_SQL = (
    "SELECT doc_id, regexp_replace(body, '[^a-zA-Z0-9 \\t\\n\\x0B\\f\\r]', '', 'g') AS body_ascii FROM articles"
)


def lowercase_column(raw: DataFrame, *, text_col: str = "body", out_col: str = "body_lower") -> DataFrame:
    """Each row's id and its lower-cased text."""
    return raw.select(ID_COLUMN, lowercase(text_col).alias(out_col))


LOWERCASE_TEXT_SQL = "SELECT doc_id, lower(body) AS body_lower FROM articles"


def _complete(key_cols: Sequence[str]):
    complete = F.lit(True)
    for c in key_cols:
        complete = complete & F.col(c).isNotNull()
    return complete


def _tuple_groups(raw: DataFrame, key_cols: Sequence[str], **carry) -> DataFrame:
    """Distinct tuples keyed by fingerprint, with copies, smallest id, completeness and ``carry`` columns.

    ``carry`` maps output names to per-row expressions that are equal within a
    tuple (functions of its texts), so any row's value stands for the tuple.
    Only the fingerprint and these values cross the shuffle.
    """
    keys = list(key_cols)
    return (
        raw.select(
            text_fingerprint(*keys).alias("fp"),
            F.col("category"),
            _complete(keys).alias("complete"),
            F.col(ID_COLUMN),
            *[e.alias(n) for n, e in carry.items()],
        )
        .groupBy("fp", "category")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(ID_COLUMN).alias("first_doc_id"),
            F.first("complete").alias("complete"),
            *[F.first(n).alias(n) for n in carry],
        )
    )


def corpus_row_counts(raw: DataFrame, *, key_cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row: raw rows, distinct tuples, and distinct tuples with no null."""
    keys = list(key_cols)
    groups = (
        raw.select(text_fingerprint(*keys).alias("fp"), _complete(keys).alias("complete"))
        .groupBy("fp")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("complete").alias("complete"))
    )
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("complete")).alias("clean_rows"),
    )


CORPUS_ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM articles) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT title, summary, body, category FROM articles)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT title, summary, body, category FROM articles
                              WHERE title IS NOT NULL AND summary IS NOT NULL
                                AND body IS NOT NULL AND category IS NOT NULL)) AS clean_rows
"""


def cleaning_loss_by_category(raw: DataFrame, *, key_cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per raw category value (null included): raw rows, distinct tuples, clean tuples, blank clean bodies."""
    groups = _tuple_groups(raw, key_cols, blank=F.coalesce(cleans_to_blank("body"), F.lit(False)))
    return groups.groupBy("category").agg(
        F.sum("copies").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("complete")).alias("clean_rows"),
        F.count_if(F.col("complete") & F.col("blank")).alias("empty_bodies"),
    )


CLEANING_LOSS_BY_CATEGORY_SQL = f"""
WITH g AS (
  SELECT title, summary, body, category, count(*) AS copies,
         (title IS NOT NULL AND summary IS NOT NULL AND body IS NOT NULL AND category IS NOT NULL) AS complete
  FROM articles GROUP BY title, summary, body, category
)
SELECT category, sum(copies)::BIGINT AS raw_rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE complete) AS clean_rows,
       count(*) FILTER (WHERE complete AND regexp_replace({SQL_CLEAN_BODY.format(c="body")},
                        '[ \\t\\n\\x0B\\f\\r]+', '', 'g') = '') AS empty_bodies
FROM g GROUP BY category
"""


def most_repeated_articles(
    raw: DataFrame, *, top_n: int = 20, key_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """The ``top_n`` tuples with the most copies (at least two), ties by smallest id."""
    groups = _tuple_groups(raw, key_cols, title=F.col("title")).where(F.col("copies") >= 2)
    top = groups.orderBy(F.desc("copies"), F.asc("first_doc_id")).limit(top_n)
    w = Window.orderBy(F.desc("copies"), F.asc("first_doc_id"))
    return top.select(
        "first_doc_id", "title", "category", "copies", F.row_number().over(w).alias("rank")
    )


MOST_REPEATED_ARTICLES_SQL = """
WITH g AS (
  SELECT min(doc_id) AS first_doc_id, title, category, count(*) AS copies
  FROM articles GROUP BY title, summary, body, category HAVING count(*) >= 2
)
SELECT first_doc_id, title, category, copies,
       CAST(row_number() OVER (ORDER BY copies DESC, first_doc_id) AS INTEGER) AS rank
FROM g ORDER BY copies DESC, first_doc_id LIMIT 20
"""


def article_reasons(raw: DataFrame, *, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Every raw row with the sorted list of checks it fails (possibly empty)."""
    checks = [
        F.when(F.col("title").isNull(), F.lit("null_title")),
        F.when(F.col("summary").isNull(), F.lit("null_summary")),
        F.when(F.col("body").isNull(), F.lit("null_body")),
        F.when(F.col("category").isNull(), F.lit("null_category")),
        F.when(F.col("category").isNotNull() & ~F.col("category").isin(list(categories)), F.lit("unknown_category")),
        F.when(F.col("body").isNotNull() & cleans_to_blank("body"), F.lit("empty_body")),
    ]
    return raw.withColumn("reasons", F.array_sort(F.array_compact(F.array(*checks))))


def validate_article_records(raw: DataFrame, *, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Rows failing at least one check: id, category as given, and the sorted reasons."""
    return article_reasons(raw, categories=categories).where(F.size("reasons") > 0).select(
        ID_COLUMN, "category", "reasons"
    )


def split_valid_records(
    raw: DataFrame, target: str, *, categories: Sequence[str] = CATEGORIES
) -> tuple[DataFrame, DataFrame]:
    """Check every row once and write failing and passing rows apart in a single pass.

    The tagged rows are written partitioned by ``quarantined``:
    ``<target>/quarantined=true`` holds failing rows with their reasons,
    ``<target>/quarantined=false`` the rows left for cleaning. Returns both as
    DataFrames: ``(doc_id, category, reasons)`` and the raw columns.
    """
    spark = raw.sparkSession
    tagged = article_reasons(raw, categories=categories).withColumn("quarantined", F.size("reasons") > 0)
    tagged.write.mode("overwrite").partitionBy("quarantined").parquet(target)
    landed = spark.read.parquet(target)
    # Partition discovery may read the flag back as text; compare it as text.
    flag = F.col("quarantined").cast("string") == F.lit("true")
    quarantine = landed.where(flag).select(ID_COLUMN, "category", "reasons")
    passed = landed.where(~flag).select(*raw.columns)
    return quarantine, passed


_CATEGORY_LIST_SQL = ", ".join(f"'{c}'" for c in CATEGORIES)

VALIDATE_ARTICLE_RECORDS_SQL = f"""
WITH r AS (
  SELECT doc_id, category, list_sort(list_filter([
    CASE WHEN title IS NULL THEN 'null_title' END,
    CASE WHEN summary IS NULL THEN 'null_summary' END,
    CASE WHEN body IS NULL THEN 'null_body' END,
    CASE WHEN category IS NULL THEN 'null_category' END,
    CASE WHEN category IS NOT NULL AND category NOT IN ({_CATEGORY_LIST_SQL}) THEN 'unknown_category' END,
    CASE WHEN body IS NOT NULL AND regexp_replace({SQL_CLEAN_BODY.format(c="body")},
              '[ \\t\\n\\x0B\\f\\r]+', '', 'g') = '' THEN 'empty_body' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM articles
)
SELECT doc_id, category, reasons FROM r WHERE len(reasons) > 0
"""


def cross_category_articles(clean: DataFrame, *, id_col: str = ID_COLUMN) -> DataFrame:
    """Clean articles filed under two or more category values with identical title, summary and body.

    Groups by a fingerprint of the three texts. After cleaning every
    (texts, category) tuple is unique, so a group holds one row per category
    value and its category set is bounded by the label set.
    """
    groups = (
        clean.select(text_fingerprint("title", "summary", "body").alias("fp"), id_col, "title", "category")
        .groupBy("fp")
        .agg(
            F.min(id_col).alias("first_doc_id"),
            F.first("title").alias("title"),
            F.array_sort(F.collect_set("category")).alias("categories"),
        )
    )
    return groups.select(
        "first_doc_id", "title", "categories", F.size("categories").cast("int").alias("n_categories")
    ).where(F.col("n_categories") >= 2)


CROSS_CATEGORY_ARTICLES_SQL = with_clean_corpus(
    """
SELECT min(doc_id) AS first_doc_id, title, list_sort(list(DISTINCT category)) AS categories,
       count(DISTINCT category)::INTEGER AS n_categories
FROM clean_corpus GROUP BY title, summary, body HAVING count(DISTINCT category) >= 2
"""
)


def category_label_variants(raw: DataFrame, *, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Raw category values that are not a valid name but become one when trimmed and lower-cased.

    Cleaning keeps such labels as distinct categories; this sizes that label
    dirt: ``(category, canonical, rows)``.
    """
    canonical = F.lower(F.trim(F.col("category")))
    return (
        raw.where(F.col("category").isNotNull() & ~F.col("category").isin(list(categories)))
        .where(canonical.isin(list(categories)))
        .groupBy("category")
        .agg(F.first(canonical).alias("canonical"), F.count(F.lit(1)).alias("rows"))
    )


CATEGORY_LABEL_VARIANTS_SQL = f"""
SELECT category, lower(trim(category)) AS canonical, count(*) AS rows
FROM articles
WHERE category IS NOT NULL AND category NOT IN ({_CATEGORY_LIST_SQL})
  AND lower(trim(category)) IN ({_CATEGORY_LIST_SQL})
GROUP BY category
"""


def near_duplicate_articles(clean: DataFrame, *, id_col: str = ID_COLUMN) -> DataFrame:
    """Groups of clean articles whose bodies are equal once whitespace runs collapse to one space and edges trim.

    Exact de-duplication keeps such bodies apart, and they can straddle a
    train-test split. One row per group with at least two distinct raw bodies:
    smallest id, articles, distinct bodies (``variants``) and sorted categories.
    Groups by a fingerprint of the normalised body, so only keys cross the
    shuffle; the category set is bounded by the label set.
    """
    normalised = F.trim(F.regexp_replace("body", r"[ \t\n\x0B\f\r]+", " "))
    keyed = clean.select(
        id_col,
        "category",
        text_fingerprint(normalised).alias("norm_fp"),
        text_fingerprint("body").alias("body_fp"),
    )
    groups = keyed.groupBy("norm_fp").agg(
        F.min(id_col).alias("first_doc_id"),
        F.count(F.lit(1)).alias("articles"),
        F.count_distinct("body_fp").alias("variants"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )
    return groups.where(F.col("variants") >= 2).select("first_doc_id", "articles", "variants", "categories")


NEAR_DUPLICATE_ARTICLES_SQL = with_clean_corpus(
    """
WITH n AS (SELECT doc_id, category, body,
                  trim(regexp_replace(body, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')) AS norm FROM clean_corpus)
SELECT min(doc_id) AS first_doc_id, count(*) AS articles, count(DISTINCT body) AS variants,
       list_sort(list(DISTINCT category)) AS categories
FROM n GROUP BY norm HAVING count(DISTINCT body) >= 2
"""
)


# The clean corpus as the CSV reader reads it back: ids dropped, empty strings (bodies that clean to
# nothing) read as null.
CSV_SINK_SQL = with_clean_corpus(
    "SELECT nullif(title, '') AS title, nullif(summary, '') AS summary, nullif(body, '') AS body, "
    "nullif(category, '') AS category FROM clean_corpus"
)
