"""Approximate profiles stay within their stated error bounds of exact brute-force counts."""

from __future__ import annotations

import math

import pytest

from corpusflow import jobs, tables


def test_distinct_terms_bounds(spark, sf01):
    exact = {r.category: r.distinct_tokens for r in jobs.vocabulary_size_by_category(spark, sf01).collect()}
    est = {r.category: r.est_distinct_tokens for r in jobs.approx_distinct_terms_by_category(spark, sf01).collect()}
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n


def test_length_percentiles_bounds(spark, sf01):
    clean = tables.clean_corpus(spark, sf01)
    lengths: dict = {}
    for r in clean.selectExpr("category", "length(body) AS n").collect():
        lengths.setdefault(r.category, []).append(r.n)
    for r in jobs.approx_length_percentiles_by_category(spark, sf01).collect():
        xs = sorted(lengths[r.category])
        assert r.articles == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(xs))
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(xs) + 1e-9
