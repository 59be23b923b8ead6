"""Search a set of query vectors against a whole table of vectors, block by block.

Vectors and queries are dealt into blocks of bounded size and every block of
queries meets every block of vectors in a task of its own. A task returns the
best hits of each query in its block; the best of those are the answer. The
vectors are copied once for each block of queries and the queries once for each
block of vectors, so blocks are as large as a task can well hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.scratch import Scratch

#: No more blocks are made to keep all cores busy once a block has so few rows.
FEWEST_ROWS = 4096

#: (query ids, queries, vector ids, vectors) -> (row of the query, vector id, score) of the hits in this block
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: str) -> Column:
    """Whether a vector is there and every component is a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def _blocks(ids: str, count: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), ids), F.lit(count)).cast("int")


def block_count(rows: int, row_bytes: int, block_bytes: int, cores: int) -> int:
    """Blocks of at most ``block_bytes``, and one for each of ``cores`` as long as those are not too small."""
    return max(1, -(-rows * row_bytes // block_bytes), min(cores, rows // FEWEST_ROWS))


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = table.column("id").to_numpy(), table.column("vector").combine_chunks()
    return ids, vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def search_in_blocks(
    vectors: DataFrame, queries: Column, search: Search, *, hits: int, score_type: str, block_bytes: int
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``hits`` best of every query among the other rows, ties to smaller ids.

    ``vectors(vec_id, vector)`` must hold usable vectors; ``queries`` says which
    rows are queries. Vectors of another length than the query's have no product
    with it and are no hits, nor are rows with its own id. A query id that
    occurs twice is searched with one of its vectors. A block takes
    ``block_bytes`` as an array of doubles.
    """
    scratch = Scratch(vectors.sparkSession, "search")
    vectors = scratch.save(vectors.where("vec_id is not null"), "vectors")
    asked = vectors.where(queries).dropDuplicates(["vec_id"])
    asked = scratch.save(asked, "queries")
    rows, longest = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    parts = block_count(rows, 8 * longest, block_bytes, vectors.sparkSession.sparkContext.defaultParallelism)
    query_parts = block_count(asked.count(), 8 * longest, block_bytes, 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))  # each block meets every block of the other side
    held = [F.col("vec_id").alias("id"), "vector", F.size("vector").alias("length")]
    left = asked.select(*held, _blocks("vec_id", query_parts, 1).alias("q"), every(parts).alias("v"))
    right = vectors.select(*held, _blocks("vec_id", parts, 2).alias("v"), every(query_parts).alias("q"))
    score = pa.int64() if score_type == "bigint" else pa.float64()

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], score)], names)
        query_ids, q = _arrays(left)
        ids, v = _arrays(right)
        row, found, scores = search(query_ids, q, ids, v)
        return pa.table([pa.array(query_ids[row]), pa.array(found), pa.array(scores, score)], names)

    pairs = left.groupBy("length", "q", "v").cogroup(right.groupBy("length", "q", "v"))
    best = pairs.applyInArrow(meet, f"query_id bigint, vec_id bigint, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= hits)
    return ranked.select("query_id", "rank", "vec_id", "score")


def best_hits(scores: np.ndarray, ids: np.ndarray, hits: int) -> np.ndarray:
    """Positions of the highest scores, best first, ties to smaller ids."""
    if len(scores) > hits:
        least = np.partition(scores, len(scores) - hits)[len(scores) - hits]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:hits]
