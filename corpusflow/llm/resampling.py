"""Draw the documents that look most like a target collection, by importance resampling.

Words and runs of words are hashed into buckets. A bucket that is more frequent
in the target than in the documents speaks for a document, and the sum of these
gains is its weight. A random number from a Gumbel distribution is added, which
turns taking the highest scores into a weighted draw without replacement.

Words come from an untrained pre-tokenizer, which returns them with their
offsets; runs are windows over neighbouring offset pairs. Texts are read once:
the buckets of each document are written, first counted over all documents and
then summed up by their gains.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from corpusflow.llm import bytetext
from corpusflow.llm.scratch import Scratch

#: A word: ASCII letters and digits, and every character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Texts go through the pre-tokenizer in parts of about this many characters, cut at a space.
PART = 1 << 18


def word_offsets(text: str, split: pre_tokenizers.Split) -> Iterator[tuple[int, int]]:
    """Start and end of every word of ``text``, in order."""
    first = 0
    while first < len(text):
        last = text.find(" ", first + PART)
        last = len(text) if last < 0 else last
        for _, (start, end) in split.pre_tokenize_str(text[first:last]):
            yield first + start, first + end
        first = last


def feature_codes(text: str, split: pre_tokenizers.Split, longest: int) -> tuple[int, np.ndarray]:
    """Number of words, and the CRC-32 of every run of 1 to ``longest`` of them, joined by one space."""
    lowered = text.encode().lower().decode()
    words = [lowered[start:end].encode() for start, end in word_offsets(lowered, split)]
    codes, found = list(map(crc32, words)), []
    spaced = [b" " + word for word in words]
    for length in range(1, min(longest, len(words)) + 1):
        found.append(np.array(codes, np.uint32))
        codes = list(map(crc32, spaced[length:], codes))  # each window grows by the word after it
    return len(words), np.concatenate(found) if found else np.zeros(0, np.uint32)


def hashed_features(texts: DataFrame, *, buckets: int, longest: int) -> DataFrame:
    """``texts(text, ...)`` with ``n_words`` and ``features``, the bucket of every feature as 16-bit numbers, for ``text``."""
    keep = [c for c in texts.columns if c != "text"]
    names = [*keep, "n_words", "features"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
        for batch in batches:
            for rows, _, _ in bytetext.pieces(batch, "text"):
                found = [feature_codes(text or "", split, longest) for text in rows.column(len(keep)).to_pylist()]
                packed = pa.array([(codes % buckets).astype(np.uint16).tobytes() for _, codes in found], pa.binary())
                sizes = pa.array([n for n, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(keep)], sizes, packed], names)

    schema = texts.select(*keep).schema.add("n_words", "long").add("features", "binary")
    return texts.select(*keep, "text").mapInArrow(hashed, schema)


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all rows; each task sends one number for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_py(), np.uint16), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = featured.select("features").mapInArrow(count, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row for each bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents, rounded down.

    Every bucket counts once more than it occurs, so none has a share of zero.
    """
    up = (target + 1.0) * (documents.sum() + len(documents))
    down = (documents + 1.0) * (target.sum() + len(target))
    return np.floor(1000 * np.log(up / down)).astype(np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 5,
    min_words: int = 20,
    longest: int = 3,
    buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs(doc_id, text)``.

    ``target(text)`` shows what is wanted. Of the documents with at least
    ``min_words`` words, the ``percent`` percent with the highest scores are
    drawn and ranked from 1; ``rank`` is null for all others. Ties go to the
    smaller id, a null id last. Null texts have no words, features or weight.
    Rows with equal ids are separate documents, other columns are ignored, and
    empty tables give no rows or, as a target, no preference. ``buckets`` is
    65,536 at most.
    """
    scratch = Scratch(docs.sparkSession, "resample")
    hashed = lambda df, name: scratch.save(hashed_features(df, buckets=buckets, longest=longest), name)
    featured, wanted = hashed(docs.select("doc_id", "text"), "documents"), hashed(target.select("text"), "target")
    gains = bucket_gains(bucket_counts(featured, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(packed.as_py(), np.uint16) for packed in batch.column(2)]
            numbers = [pa.array([f(x) for x in own], pa.int64()) for f in (len, lambda x: int(gains[x].sum()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *numbers], ["doc_id", "n_words", "n_features", "weight"])

    weighed = featured.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    chance = (drawn.cast("double") + 0.5) / float(1 << 32)
    weighed = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))

    # Ranks over all documents: sorted ranges, each numbered on its own and moved on by the rows before it.
    order = [F.col("n_words") < min_words, F.desc("score"), F.col("doc_id").asc_nulls_last(), F.desc("n_features")]
    ranges = weighed.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ranges = scratch.save(ranges, "ranges")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"), F.count_if(F.col("n_words") >= min_words).alias("fit"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("range", before.alias("before"), F.floor(F.sum("fit").over(Window.partitionBy()) * percent / 100).alias("taken"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    ranked = ranges.join(F.broadcast(sizes), "range").withColumn("place", place)  # one row for each range
    rank = F.when(F.col("place") <= F.col("taken"), F.col("place"))
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
