"""Approximate nearest neighbours by counting collisions on single projections.

A block of vectors is indexed by a number of random projections, each a sorted
array. A query looks at the window around its own projection in every array.
Vectors that lie in the window of enough projections collide often enough to be
worth an exact product. If that yields too few, the windows widen step by step,
which has the effect of hashing anew with wider buckets (virtual rehashing)
without building another index.

The nearest by inner product are the nearest by distance once every vector gets
one more component that makes all equally long.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.vectors import best_hits, search_in_blocks, usable


def colliding_search(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    *,
    hits: int,
    projections: int,
    collisions: float,
    verified: float,
    seed: int,
):
    """The ``hits`` best vectors found for each query as (row of the query, id, score)."""
    vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
    squares = (vectors**2).sum(axis=1)
    longest = squares.max()
    directions = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, projections))
    filled = np.hstack([vectors, np.sqrt(np.maximum(longest - squares, 0))[:, None]]) / np.sqrt(longest)
    lengths = np.sqrt((queries**2).sum(axis=1, keepdims=True))
    keys = (filled @ directions).T
    order = np.argsort(keys, axis=1).astype(np.int32)
    # One after another, far enough apart that a single binary search finds a place in each array.
    apart = 4 * np.abs(keys).max() + 1000
    shift = np.arange(projections) * apart
    places = (np.take_along_axis(keys, order, axis=1) + shift[:, None]).ravel()
    first = np.arange(projections) * len(ids)
    order = order.ravel()
    asked = np.clip(queries / lengths @ directions[:-1], -apart / 4, apart / 4) + shift
    wanted = min(len(ids), max(4 * hits, int(verified * len(ids))))
    threshold = int(np.ceil(collisions * projections))
    out, width = [], 0.5
    for i in range(len(queries)):
        counts = np.zeros(len(ids), np.int64)
        low = high = np.searchsorted(places, asked[i])
        width *= 0.8  # begins just below what the last query needed
        while True:
            wider_low = np.maximum(np.searchsorted(places, asked[i] - width), first)
            wider_high = np.minimum(np.searchsorted(places, asked[i] + width, "right"), first + len(ids))
            new = [order[a:b] for a, b in zip(wider_low, low, strict=True)]
            new += [order[a:b] for a, b in zip(high, wider_high, strict=True)]
            counts += np.bincount(np.concatenate(new), minlength=len(ids))
            low, high = wider_low, wider_high
            near = np.flatnonzero(counts >= threshold)
            if len(near) >= wanted or (high - low).min() == len(ids):
                break
            width *= 1.15
        near = near[ids[near] != query_ids[i]]
        scores = vectors[near] @ queries[i]
        top = best_hits(scores, ids[near], hits)
        out.append((np.full(len(top), i), ids[near][top], scores[top]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def nearest_vectors(
    table: DataFrame,
    queries: Column,
    *,
    hits: int = 20,
    projections: int = 64,
    collisions: float = 0.8,
    verified: float = 0.2,
    block_bytes: int = 16 << 20,
    seed: int = 5,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the top ``hits`` by inner product, scores exact in double precision.

    ``table`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on
    ``vec_id``. Vectors that are null, zero or hold a null or non-finite
    component take no part; those of another length than the query's are not
    near it. A vector is verified once it collides on the share
    ``collisions`` of the projections; windows widen until the share
    ``verified`` of a block is. More of either raises recall and cost. Ties go
    to the smaller id.
    """
    some = F.exists("embedding", lambda x: x != 0)
    vectors = table.where(usable("embedding") & some).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))

    def search(query_ids, asked, ids, held):
        return colliding_search(
            query_ids, asked, ids, held, hits=hits, projections=projections, collisions=collisions, verified=verified, seed=seed
        )

    return search_in_blocks(vectors, queries, search, hits=hits, score_type="double", block_bytes=block_bytes)
