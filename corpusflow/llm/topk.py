"""Exact search for the largest inner products of integer vectors, with early pruning.

Vectors are walked through from the longest to the shortest. All are rotated by
the singular vectors of the block, so the first few coordinates carry most of a
product; what the rest can add is bounded by the product of the remaining
lengths (Cauchy-Schwarz). A vector whose bound falls short of the query's
current k-th best is never multiplied out, and the walk ends for a query as
soon as the length of the next vector alone rules everything out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.vectors import best_hits, search_in_blocks, usable

#: Vectors and queries that are scored together, and the share of the squared lengths that the first coordinates should carry.
STEP, QUERIES = 512, 2048
HEAD_SHARE = 0.6


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, by floating point where no rounding can happen."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[-1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def pruned_search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, hits: int):
    """The ``hits`` best vectors of each query as (row of the query, id, score)."""
    norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.lexsort((ids, -norms))
    ids, vectors, norms = ids[order], vectors[order], norms[order]
    values, axes = np.linalg.eigh(vectors.T.astype(np.float64) @ vectors.astype(np.float64))
    axes, carried = axes[:, ::-1], np.cumsum(values[::-1]) / max(values.sum(), 1e-300)
    head = min(int(np.searchsorted(carried, HEAD_SHARE)) + 1, vectors.shape[1])
    axes, turned = axes[:, :head], vectors @ axes[:, :head]
    rest = np.sqrt(np.maximum(norms**2 - (turned**2).sum(axis=1), 0))
    found = []
    for a in range(0, len(queries), QUERIES):
        asked = queries[a : a + QUERIES]
        rows, near, scores = _walk(query_ids[a : a + QUERIES], asked, asked @ axes, ids, vectors, norms, turned, rest, hits)
        found.append((rows + a, near, scores))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _walk(query_ids, queries, asked, ids, vectors, norms, turned, rest, hits: int):
    """Search vectors that are sorted by falling ``norms``; ``asked`` and ``turned`` are the rotated heads of both sides."""
    lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    asked_rest = np.sqrt(np.maximum(lengths**2 - (asked**2).sum(axis=1), 0))
    best = np.full((len(queries), hits), -np.inf)  # the scores so far, in rising order
    least = np.iinfo(np.int64).min
    found_scores, found_ids = np.full((len(queries), hits), least), np.zeros((len(queries), hits), np.int64)
    slack = 1 + 1e-9
    active = np.arange(len(queries))
    for a in range(0, len(ids), STEP):
        active = active[lengths[active] * norms[a] * slack + 1e-6 >= best[active, 0]]
        if not len(active):
            break
        part = slice(a, a + STEP)
        bound = asked[active] @ turned[part].T
        bound += (asked_rest[active, None] * slack + 1e-6) * (rest[part] * slack + 1e-6) + 1e-6 * (1 + norms[a])
        open_ = bound >= best[active, :1]
        rows = np.flatnonzero(open_.any(axis=1))
        columns = np.flatnonzero(open_.any(axis=0))
        if not len(rows):
            continue
        exact = products(queries[active[rows]], vectors[part][columns])
        own = ids[part][columns]
        for i, scores in zip(active[rows], exact, strict=True):
            keep = (scores >= best[i, 0]) & (own != query_ids[i])
            if keep.any():
                s = np.concatenate([found_scores[i][np.isfinite(best[i])[::-1]], scores[keep]])
                n = np.concatenate([found_ids[i][np.isfinite(best[i])[::-1]], own[keep]])
                top = best_hits(s, n, hits)
                found_scores[i, : len(top)], found_ids[i, : len(top)] = s[top], n[top]
                best[i, hits - len(top) :] = s[top][::-1]
    rows, places = np.nonzero(np.isfinite(best[:, ::-1]))
    return rows, found_ids[rows, places], found_scores[rows, places]


def largest_products(
    table: DataFrame, queries: Column, *, hits: int = 5, scale: int = 256, block_bytes: int = 16 << 20
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: exact top ``hits`` by inner product of the vectors ``floor(scale * x)``.

    ``table`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on
    ``vec_id``. Null vectors and those with a null or non-finite component take
    no part; an all-zero vector does. Vectors of another length than the query's
    have no product with it. Ties go to the smaller id, and a query
    with fewer candidates than ``hits`` gets them all.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = table.where(usable("embedding")).select("vec_id", whole.alias("vector"))

    def search(query_ids, asked, ids, held):
        return pruned_search(query_ids, asked, ids, held, hits)

    return search_in_blocks(vectors, queries, search, hits=hits, score_type="bigint", block_bytes=block_bytes)
