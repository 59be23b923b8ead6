"""Mix sources to target weights by repeating each document a random number of times.

How often a source has to be repeated on average follows from its target weight
and its size. The count of each document is drawn from a Poisson distribution
with that mean, by inverting it at a number that a hash of the document gives.
Any worker draws the same count for the same document, a rate of 2.3 needs no
rounding, and sources keep their variety instead of losing whole blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.scratch import Scratch

#: Counts with a larger mean are the sum of several draws, which keeps the table of chances short and exact.
LARGEST_DRAWN = 32


def uniform(seed: int, *columns: str | Column) -> Column:
    """A number from 0 up to 1 that depends only on ``seed`` and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def poisson_chances(mean: Column) -> Column:
    """Chances of at most 0, 1, 2, ... events, as far as they stay below 1 for the numbers of :func:`uniform`."""
    step = F.struct(F.exp(-mean).alias("chance"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(3 * LARGEST_DRAWN + 20)),
        step,
        lambda acc, k: F.struct(
            (acc["chance"] * mean / k).alias("chance"),
            F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + acc["chance"] * mean / k)).alias("sums"),
        ),
        lambda acc: acc["sums"],
    )


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, *, flatten: float = 0.5) -> DataFrame:
    """``(source, rate)``: how often each document of a source is repeated on average.

    Size is counted in characters of text. ``weights`` gives the wanted share of
    each source; sources that it does not name get no part. Without it, shares
    follow the sizes to the power ``flatten``: 1 keeps the mix, 0 makes all
    sources alike. Rates keep the total size. A null source is one source.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("size", F.lit(float(flatten))))
    else:
        given = [F.when(F.col("source") == k, F.lit(float(v))) for k, v in weights.items()]
        wanted = sizes.withColumn("weight", F.coalesce(*given, F.lit(0.0)))
    total = wanted.agg(F.sum("size").alias("all_size"), F.sum(F.when(F.col("size") > 0, F.col("weight"))).alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")
    return wanted.join(F.broadcast(total)).select("source", F.when(F.col("size") > 0, rate).otherwise(0.0).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, *, flatten: float = 0.5, seed: int = 17
) -> DataFrame:
    """The rows of ``docs(doc_id, text, source, ...)``, repeated to the wanted mix and in random order, with ``copy`` from 1.

    See :func:`repetition_rates` for the arguments. A document may get no copy.
    Rows with the same id and text get equally many copies. Documents of a
    source without any text are left out, as no number of copies gives them a
    share. An existing column ``copy`` is replaced.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_DRAWN), F.lit(1)).cast("int")
    rates = repetition_rates(docs, weights, flatten=flatten).withColumn("_draws", draws)
    rates = rates.select(F.col("source").alias("_source"), "_draws", poisson_chances(F.col("rate") / F.col("_draws")).alias("_chances"))
    rates = scratch.save(rates, "rates")  # so that Spark knows its size when it picks the join
    columns = [c for c in docs.columns if c != "copy"]
    drawn = docs.withColumn("_document", F.xxhash64("doc_id", "text"))
    drawn = drawn.join(rates, F.col("source").eqNullSafe(F.col("_source")))
    # Sums of independent Poisson numbers are Poisson numbers.
    one = lambda k: F.size(F.filter("_chances", lambda c: c <= uniform(seed, "_document", k)))
    count = F.aggregate(F.sequence(F.lit(1), "_draws"), F.lit(0), lambda total, k: total + one(k))
    copies = drawn.withColumn("_count", count).where("_count > 0")
    copies = copies.select(*columns, F.explode(F.sequence(F.lit(1), "_count")).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy", F.length("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = copies.withColumn("_place", place).repartition(partitions, "_place")
    return dealt.sortWithinPartitions(F.xxhash64("_place")).drop("_place")
