"""Skewed and repartitioned inputs give the same, exact results."""

from __future__ import annotations

from collections import Counter
from support import articles_frame
from corpusflow.operators import clean, features


def _skewed(spark, n=3000):
    # Made-up corpus: one article copied across a third of the rows, and one category holding most rows.
    rows = []
    for i in range(n):
        if i % 3 == 0:
            rows.append((i, "Hot", "s", "<p>hot hot body</p>", "medicine"))
        else:
            cat = "medicine" if i % 5 else f"cat{i % 7}"
            rows.append((i, f"t{i % 50}", "s", f"word{i % 11} word{i % 13} common", cat))
    return articles_frame(spark, rows).repartition(8)


def test_scrub_and_counts_under_skew(spark):
    df = _skewed(spark)
    raw = [tuple(r) for r in df.collect()]
    distinct = Counter((t, s, b, c) for _, t, s, b, c in raw)
    assert clean.scrub(df).count() == len(distinct)
    copies = {r.doc_id: r.copies for r in clean.dedup_exact(df).collect()}
    assert max(copies.values()) == 1000 and sum(copies.values()) == len(raw)
    top = clean.most_repeated_articles(df).orderBy("rank").first()
    assert (top.first_doc_id, top.copies) == (0, 1000)
