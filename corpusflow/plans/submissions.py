"""What submissions tell: which ones editors should see first and why they were filed so, and how their words change."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.stopwords import report_stop_words
from corpusflow.functions.text import clean_body, remove_stop_words, tokenize
from corpusflow.functions.timeutil import utc_date
from corpusflow.operators import classifier as clf
from corpusflow.operators import features
from corpusflow.operators.clean import SQL_CLEAN_BODY
from corpusflow.operators.profile import SQL_REPORT_STOP_WORDS, SQL_TOKENS
from corpusflow.plans.analysis import submission_content
from corpusflow.plans.labelled import MERGE_REVIEWED_ARTICLES_SQL


def editor_review_queue(fitted: clf.FittedClassifier, new_articles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Submissions without an editor's verdict, those the classifier is least sure about first.

    ``margin`` is how far the most probable class leads. Items without any text
    come first, with a null margin. Only open items are scored.
    """
    judged = reviews.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("undecided_reviews"), F.count("editor_category").alias("verdicts")
    )
    items = new_articles.select("item_id", "feed", "published_at").distinct().join(judged, "item_id", "left")
    still_open = items.where(F.coalesce("verdicts", F.lit(0)) == 0)
    texts = submission_content(new_articles).select("item_id", "content").join(still_open, "item_id", "left_semi")
    ranked = F.sort_array("probabilities", asc=False)
    lead = F.get(ranked, F.lit(0)) - F.coalesce(F.get(ranked, F.lit(1)), F.lit(0.0))
    scored = clf.predict(fitted, texts, keep=["item_id"]).select(
        "item_id", F.col("predicted_category").alias("suggested_category"), lead.alias("margin")
    )
    return (
        still_open.join(scored, "item_id", "left")
        .select(
            "item_id", "feed", "published_at", F.coalesce("undecided_reviews", F.lit(0)).alias("undecided_reviews"),
            "suggested_category", "margin",
        )
        .orderBy(F.asc_nulls_first("margin"), "published_at", "item_id")
    )


def unknown_terms_by_day(new_articles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per submission day: items, their tokens, and how many of these the classifier's vocabulary lacks."""
    items = new_articles.select("item_id", utc_date("published_at").alias("published_date")).distinct()
    items = items.groupBy("published_date").agg(F.count(F.lit(1)).alias("items"))
    tokens = submission_content(new_articles).select(
        utc_date("published_at").alias("published_date"), F.explode(features.model_tokens("content")).alias("token")
    )
    counted = tokens.groupBy("published_date", "token").agg(F.count(F.lit(1)).alias("n"))
    known = vocabulary.select("token", F.lit(True).alias("known"))
    sums = counted.join(known, "token", "left").groupBy("published_date").agg(
        F.sum("n").alias("tokens"), F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("unknown_tokens")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    report = items.join(sums, "published_date", "left").select("published_date", "items", count("tokens"), count("unknown_tokens"))
    share = F.when(F.col("tokens") > 0, F.col("unknown_tokens") / F.col("tokens"))
    return report.withColumn("unknown_share", share).orderBy("published_date")


def explain_predictions(fitted: clf.FittedClassifier, new_articles: DataFrame, *, n: int = 20) -> DataFrame:
    """Per classified submission, the ``n`` terms that spoke most for its category and against the runner-up.

    ``log_odds`` is by how much the category leads, as the logarithm of the two
    probabilities' ratio. It is taken from the model's margins, so it stays
    finite where a probability rounds to 0. ``terms`` lists what single terms
    add to it, and ``rest`` is everything else.
    """
    names = F.array(*[F.lit(c) for c in fitted.labels])
    place = lambda name: (F.array_position(names, F.col(name)) - 1).cast("int")
    scored = clf.predict(fitted, submission_content(new_articles), keep=["item_id", "content", "rawPrediction"])
    scored = scored.withColumn("runner_up", clf.runner_up("probabilities", fitted.labels))
    margin = lambda name: F.get(vector_to_array("rawPrediction"), place(name))
    items = scored.select(
        "item_id", "predicted_category", "runner_up", F.col("probability").alias("confidence"),
        (margin("predicted_category") - margin("runner_up")).alias("log_odds"), "content",
    )
    item = [c for c in items.columns if c != "content"]
    # Explodes items without tokens too, so that they keep a row.
    counted = items.select(*item, F.explode_outer(features.model_tokens("content")).alias("token"))
    counted = counted.groupBy(*item, "token").agg(F.count(F.lit(1)).alias("count"))
    for_category, against = (F.get("per_class", place(name)) for name in ("predicted_category", "runner_up"))
    weighed = counted.join(clf.term_weights(new_articles.sparkSession, fitted), "token", "left")
    weighed = weighed.withColumn("weight", F.col("count") * (for_category - against))
    best = Window.partitionBy("item_id").orderBy(F.desc_nulls_last("weight"), "token")
    ranked = weighed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    term = F.when(F.col("weight") > 0, F.struct("rank", "token", "count", "weight"))
    listed = ranked.groupBy(*item).agg(F.array_sort(F.collect_list(term)).alias("terms"))
    terms = F.transform("terms", lambda t: F.struct(t["token"].alias("token"), t["count"].alias("count"), t["weight"].alias("weight")))
    named = F.aggregate("terms", F.lit(0.0), lambda total, t: total + t["weight"])
    return listed.select(*item, terms.alias("terms"), (F.col("log_odds") - named).alias("rest"))


def trending_terms_by_category(labelled: DataFrame, new_articles: DataFrame, *, top_k: int = 50) -> DataFrame:
    """Per category and week, the ``top_k`` terms whose share of the items rose most since the week before.

    ``labelled`` has the items with their category and raw body. Weeks begin on
    Monday, in UTC. A week has no rows if the category had no items in the week
    before.
    """
    week = F.trunc(utc_date(F.min("published_at")), "week").cast("date")
    weeks = new_articles.groupBy("item_id").agg(week.alias("week"))
    tokens = F.array_distinct(remove_stop_words(tokenize(clean_body("body")), report_stop_words()))
    items = labelled.select("item_id", "category", tokens.alias("tokens")).join(weeks, "item_id")

    def with_week_before(rows: DataFrame, keys: list[str], now: str, before: str) -> DataFrame:
        counts = rows.groupBy(*keys, "week").agg(F.count(F.lit(1)).alias("n"))
        none = F.lit(0).cast("long")
        own = F.struct(F.col("week"), F.col("n").alias(now), none.alias(before))
        later = F.struct(F.date_add("week", 7).alias("week"), none.alias(now), F.col("n").alias(before))
        both = counts.select(*keys, F.inline(F.array(own, later)))
        return both.groupBy(*keys, "week").agg(F.sum(now).alias(now), F.sum(before).alias(before))

    sizes = with_week_before(items, ["category"], "all_items", "all_previous").where("all_items > 0 AND all_previous > 0")
    uses = items.select("category", "week", F.explode("tokens").alias("token"))
    uses = with_week_before(uses, ["category", "token"], "items", "previous_items").where("items > 0")
    # Within a category and week the common denominator is the same, so whole numbers rank the rises exactly.
    gain = F.col("items") * F.col("all_previous") - F.col("previous_items") * F.col("all_items")
    rising = uses.join(sizes, ["category", "week"]).withColumn("gain", gain).where("gain > 0")
    best = Window.partitionBy("category", "week").orderBy(F.desc("gain"), "token")
    rise = F.col("items") / F.col("all_items") - F.col("previous_items") / F.col("all_previous")
    return rising.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_k).select(
        "category", "week", "token", "rank", "items", "previous_items", rise.alias("rise")
    )


# ---------------------------------------------------------------- DuckDB SQL of the same results

TRENDING_TERMS_BY_CATEGORY_SQL = f"""
WITH m AS ({MERGE_REVIEWED_ARTICLES_SQL}),
i AS (SELECT m.item_id, category, date_trunc('week', published_at)::DATE AS week, {SQL_CLEAN_BODY.format(c="body")} AS text
      FROM m JOIN (SELECT DISTINCT item_id, published_at FROM new_articles) p ON m.item_id = p.item_id),
s AS (SELECT category, week, count(*) AS n FROM i GROUP BY ALL),
w AS (SELECT DISTINCT item_id, category, week, unnest({SQL_TOKENS.format(c="text")}) AS token FROM i),
t AS (SELECT category, week, token, count(*) AS n FROM w WHERE lower(token) NOT IN ({SQL_REPORT_STOP_WORDS}) GROUP BY ALL),
r AS (SELECT t.category, t.week, t.token, t.n AS items, coalesce(b.n, 0) AS previous_items, s.n AS size, p.n AS size_before
      FROM t JOIN s ON s.category = t.category AND s.week = t.week
      JOIN s p ON p.category = t.category AND p.week = t.week - 7
      LEFT JOIN t b ON b.category = t.category AND b.week = t.week - 7 AND b.token = t.token),
k AS (SELECT *, row_number() OVER (PARTITION BY category, week
             ORDER BY items * size_before - previous_items * size DESC, token) AS rank
      FROM r WHERE items * size_before > previous_items * size)
SELECT category, week, token, rank::INTEGER AS rank, items, previous_items,
       items / size - previous_items / size_before AS rise
FROM k WHERE rank <= 50
"""

UNKNOWN_TERMS_BY_DAY_SQL = (
    features.SQL_MODEL_TOKENS
    + f""",
i AS (SELECT DISTINCT item_id, published_at::DATE AS published_date, summary, body FROM new_articles),
w AS (SELECT published_date, unnest(list_filter(
        regexp_split_to_array(lower(concat_ws(' ', summary, {SQL_CLEAN_BODY.format(c="body")})), '[ \\t\\n\\x0B\\f\\r]'),
        lambda x: x <> '' AND lower(x) NOT IN ({features.SQL_MODEL_STOP_WORDS}))) AS token FROM i),
u AS (SELECT published_date, count(*) AS tokens, count(*) FILTER (vocab.token IS NULL) AS unknown_tokens
      FROM w LEFT JOIN vocab ON w.token = vocab.token GROUP BY published_date),
d AS (SELECT published_date, count(*) AS items FROM i GROUP BY published_date)
SELECT d.published_date, items, coalesce(tokens, 0) AS tokens, coalesce(unknown_tokens, 0) AS unknown_tokens,
       CASE WHEN tokens > 0 THEN unknown_tokens / tokens END AS unknown_share
FROM d LEFT JOIN u ON d.published_date = u.published_date ORDER BY d.published_date
"""
)
