"""Cleaning, tokenising and stop-word rules on hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from corpusflow.functions import stopwords
from corpusflow.functions.text import (
    clean_body,
    cleans_to_blank,
    is_blank,
    lowercase,
    remove_stop_words,
    strip_html,
    strip_special_chars,
    tokenize,
)

CLEAN_CASES = [
    ("<p>Hello, World!</p>", "hello world"),
    ("MixedCase TEXT", "mixedcase text"),
    ("<p>a</p><p>b</p>", "ab"),
    ("<script>x=1</script>", "x1"),
    ("a &amp; b", "a amp b"),
    ("1 < 2 and 3 > 2", "1  2"),
    ("x<y", "xy"),
    ("Caffè città", "caff citt"),
    ("state-of-the-art", "stateoftheart"),
    ("Don't", "dont"),
    ("!!!", ""),
    ("<p></p>", ""),
    ("line\r\nbreak\ttab\x0bvt\x0cff", "line\r\nbreak\ttab\x0bvt\x0cff"),
    ("<a\nhref='x'>multi-line tag</a>", "multiline tag"),
    ("no\u00a0break", "nobreak"),
]


def test_clean_body_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEAN_CASES)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_body("t").alias("c")).collect()}
    assert [got[i] for i in range(len(CLEAN_CASES))] == [c for _, c in CLEAN_CASES]


def test_steps_separately_and_null(spark):
    df = spark.createDataFrame([("<b>Ä-x</b>",), (None,)], "t string")
    rows = df.select(strip_html("t").alias("h"), strip_special_chars("t").alias("s"), lowercase("t").alias("l")).collect()
    assert tuple(rows[0]) == ("Ä-x", "bxb", "<b>ä-x</b>")
    assert tuple(rows[1]) == (None, None, None)


@pytest.mark.parametrize(
    "text, tokens",
    [("A  b", ["a", "b"]), (" a", ["a"]), ("a  ", ["a"]), ("", []), ("  ", []), ("x\ty\nz\x0bw\x0cv\rq", list("xyzwvq"))],
)
def test_tokenize(spark, text, tokens):
    assert spark.createDataFrame([(text,)], "t string").select(tokenize("t")).first()[0] == tokens


def test_tokenize_null_gives_null(spark):
    assert spark.createDataFrame([(None,)], "t string").select(tokenize("t")).first()[0] is None


def test_spark_list_matches_spark(spark):
    assert list(stopwords.SPARK_ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(stopwords.SPARK_ENGLISH_STOP_WORDS) == 181


def test_report_list():
    words = stopwords.report_stop_words()
    assert {"the", "one", "http", "", "twenty", "later", "’s"} <= set(words)
    assert len(words) == len(set(words))
    assert "zzextra" in stopwords.report_stop_words(["zzextra"])


def test_remove_stop_words_keeps_order_repeats_and_ignores_case(spark):
    df = spark.createDataFrame([(["The", "cat", "the", "cat", "AND"],)], "t array<string>")
    assert df.select(remove_stop_words("t", ["the", "and"])).first()[0] == ["cat", "cat"]
    assert df.select(remove_stop_words("t", [])).first()[0] == ["The", "cat", "the", "cat", "AND"]


def test_blank_shortcut_agrees(spark):
    texts = [t for t, _ in CLEAN_CASES] + ["   ", "<p> </p>", "é", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(cleans_to_blank("t").alias("a"), is_blank(clean_body("t")).alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_filter_is_a_hash_lookup(spark):
    df = spark.createDataFrame([("x",)], "t string").where(~F.lower("t").isin(stopwords.report_stop_words()))
    assert "INSET" in df._jdf.queryExecution().optimizedPlan().toString()


def test_only_ascii_letters_digits_and_whitespace_stay(spark):
    every = "".join(chr(i) for i in range(1, 0x11000) if not 0xD800 <= i < 0xE000)
    kept = "".join(c for c in every if c.isascii() and (c.isalnum() or c in " \t\n\x0b\f\r"))
    assert spark.createDataFrame([(every,)], ["t"]).select(strip_special_chars("t")).first()[0] == kept
