"""Features for the category classifier: label index, vocabulary, term counts, deviations.

The model sees ``content`` (raw summary, one space, cleaned body) lower-cased,
split at single whitespace characters with empty pieces dropped, and without
Spark's default English stop words. These functions compute each fitted
piece with DataFrame aggregates and deterministic tie-breaks, so they can be
checked on their own and then placed in the ML pipeline as fitted stages.

Only model-sized results reach the driver: the label list (one entry per
class) and the vocabulary (at most ``vocab_size`` terms).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.stopwords import SPARK_ENGLISH_STOP_WORDS
from corpusflow.functions.text import remove_stop_words, tokenize
from corpusflow.operators.clean import with_clean_corpus


def model_tokens(content: str = "content", stop_words: Sequence[str] | None = SPARK_ENGLISH_STOP_WORDS):
    """The classifier's token column: tokens of ``content`` without ``stop_words`` (ignoring case)."""
    return remove_stop_words(tokenize(content), list(stop_words or []))


def index_labels(train: DataFrame, *, category_col: str = "category") -> DataFrame:
    """``(category, label, train_rows)``: label = position by training rows descending, then name."""
    counts = train.groupBy(category_col).agg(F.count(F.lit(1)).alias("train_rows"))
    # One row per class reaches this window.
    order = Window.orderBy(F.desc("train_rows"), F.asc(category_col))
    return counts.select(
        category_col, (F.row_number().over(order) - 1).cast("double").alias("label"), "train_rows"
    )


def term_doc_counts(docs: DataFrame, *, tokens_col: str = "filtered") -> DataFrame:
    """Per token: ``term_count`` (occurrences) and ``doc_count`` (rows holding it).

    A row's tokens are sorted in place, so that the first use of each can be
    told from its repeats. Both counts then come from one aggregate, and a task
    shuffles its vocabulary instead of every pair of row and token.
    """
    is_first = lambda token, i: (i == 0) | ~token.eqNullSafe(F.get("tokens", i - 1))
    uses = F.transform("tokens", lambda token, i: F.struct(token.alias("token"), is_first(token, i).alias("first")))
    return (
        docs.select(F.sort_array(tokens_col).alias("tokens"))
        .select(F.inline(uses))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("term_count"), F.count_if("first").alias("doc_count"))
    )


def fit_vocabulary(
    docs: DataFrame, *, vocab_size: int = 10_000, tokens_col: str = "filtered"
) -> DataFrame:
    """The ``vocab_size`` tokens with the highest total count, ties by token: ``(token, index, term_count, doc_count)``.

    The cut is a global top-k (each task keeps its own top ``vocab_size``, then
    one merge), so only ``vocab_size`` rows per task move.
    """
    counts = term_doc_counts(docs, tokens_col=tokens_col)
    top = counts.orderBy(F.desc("term_count"), F.asc("token")).limit(vocab_size)
    order = Window.orderBy(F.desc("term_count"), F.asc("token"))
    return top.select(
        "token", (F.row_number().over(order) - 1).cast("int").alias("index"), "term_count", "doc_count"
    )


def count_vectorize(
    docs: DataFrame,
    vocab: DataFrame,
    *,
    id_col: str = "doc_id",
    tokens_col: str = "filtered",
) -> DataFrame:
    """Long-form raw counts ``(doc_id, token, index, n)`` of vocabulary tokens in each row.

    Spark picks the join by the size of the vocabulary.
    """
    hits = docs.select(id_col, F.explode(tokens_col).alias("token")).join(vocab.select("token", "index"), "token")
    return hits.groupBy(id_col, "token", "index").agg(F.count(F.lit(1)).alias("n"))


def term_deviations(counts: DataFrame, vocab: DataFrame, n_rows: int, *, id_col: str = "doc_id") -> DataFrame:
    """Per vocabulary term, the sample standard deviation (divisor N - 1) of its count over ``n_rows`` rows.

    Rows without the term count 0; the deviation is 0 when ``n_rows < 2``. The
    squared distances from the mean are summed over the rows with the term, and
    those of the zeros are added, so nothing cancels at large row counts.
    """
    rows, mean = F.count("n"), F.avg("n")
    squares = F.var_pop("n") * rows + mean * mean * rows * (F.lit(n_rows) - rows) / F.lit(float(max(n_rows, 1)))
    sums = counts.groupBy("token").agg(squares.alias("squares"))
    std = F.sqrt(F.coalesce("squares", F.lit(0.0)) / F.lit(max(n_rows - 1.0, 1.0)))
    std = F.lit(0.0) if n_rows < 2 else std
    return vocab.select("token", "index").join(sums, "token", "left").select("token", "index", std.alias("std"))


# ---------------------------------------------------------------- DuckDB SQL of the same results

SQL_MODEL_STOP_WORDS = ", ".join("'" + w.replace("'", "''") + "'" for w in SPARK_ENGLISH_STOP_WORDS)
_SQL_SPLIT = "CASE WHEN ('0x' || substr(md5('42:' || doc_id::VARCHAR), 1, 8))::BIGINT % 100 >= 80 THEN 'test' ELSE 'train' END"

SQL_MODEL_TOKENS = with_clean_corpus(
    f"""
WITH s AS (SELECT doc_id, category, concat_ws(' ', summary, body) AS content, {_SQL_SPLIT} AS split FROM clean_corpus),
tk AS (SELECT doc_id, split, unnest(list_filter(regexp_split_to_array(lower(content), '[ \\t\\n\\x0B\\f\\r]'),
              lambda x: x <> '' AND lower(x) NOT IN ({SQL_MODEL_STOP_WORDS}))) AS token FROM s),
n AS (SELECT count(*) AS n FROM s WHERE split = 'train'),
dt AS (SELECT doc_id, token, count(*) AS n FROM tk WHERE split = 'train' GROUP BY doc_id, token),
tc AS (SELECT token, sum(n)::BIGINT AS term_count, count(*) AS doc_count FROM dt GROUP BY token),
vocab AS (SELECT token, (row_number() OVER (ORDER BY term_count DESC, token) - 1)::INTEGER AS index,
                 term_count, doc_count
          FROM tc ORDER BY term_count DESC, token LIMIT 10000)
"""
)

INDEX_LABELS_SQL = with_clean_corpus(
    f"""
WITH c AS (SELECT category, count(*) AS train_rows FROM clean_corpus WHERE {_SQL_SPLIT} = 'train' GROUP BY category)
SELECT category, (row_number() OVER (ORDER BY train_rows DESC, category) - 1)::DOUBLE AS label, train_rows FROM c
"""
)

FIT_VOCABULARY_SQL = SQL_MODEL_TOKENS + "SELECT token, index, term_count, doc_count FROM vocab"

COUNT_VECTORIZE_SQL = (
    SQL_MODEL_TOKENS
    + """
SELECT tk.doc_id, tk.token, vocab.index, count(*) AS n
FROM tk JOIN vocab ON tk.token = vocab.token GROUP BY tk.doc_id, tk.token, vocab.index
"""
)

SCALE_FEATURES_SQL = (
    SQL_MODEL_TOKENS
    + """,
c AS (SELECT tk.doc_id, tk.token, count(*)::DOUBLE AS n FROM tk JOIN vocab ON tk.token = vocab.token
      WHERE tk.split = 'train' GROUP BY tk.doc_id, tk.token),
m AS (SELECT token, sum(n) AS s, sum(n * n) AS ss FROM c GROUP BY token)
SELECT vocab.token, vocab.index,
       CASE WHEN n.n < 2 THEN 0.0
            ELSE sqrt(greatest((coalesce(m.ss, 0) - coalesce(m.s, 0) * coalesce(m.s, 0) / n.n) / (n.n - 1), 0)) END AS std
FROM vocab CROSS JOIN n LEFT JOIN m ON vocab.token = m.token
"""
)
