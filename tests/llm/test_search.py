import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusflow.llm import annhash, topk
from corpusflow.llm.vectors import block_count


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=16) * rng.choice([0.2, 1, 3])).astype(np.float32).tolist()) for i in range(900)]
    rows += [(i, rows[40][1]) for i in range(900, 930)]  # ties
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] + [1.0] * 15), (1060, [None] + [1.0] * 15), (1080, [float("inf")] * 16)]
    return rows, spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").withColumn("score", F.lit("extra"))


def ranking(rows, query, hits, value):
    scored = sorted((-value(v), i) for i, v in rows if i != query)
    return [(query, k + 1, i, -s) for k, (s, i) in enumerate(scored[:hits])]


def test_integer_products_are_exact(vectors):
    rows, table = vectors
    whole = {i: np.floor(256 * np.array(v, np.float64)).astype(int) for i, v in rows} | {1020: np.zeros(16, int)}
    found = topk.largest_products(table, F.col("vec_id") % 20 == 0, hits=5, block_bytes=20 * 16 * 8)
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        expected += ranking(whole.items(), q, 5, lambda v, q=q: int(v @ whole[q]))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_most_of_the_nearest_are_found(vectors):
    rows, table = vectors
    found = annhash.nearest_vectors(table, F.col("vec_id") % 20 == 0, hits=10, block_bytes=500 * 16 * 8).collect()
    exact = {i: np.array(v, np.float64) for i, v in rows}
    hit = total = 0
    for q in (i for i in exact if i % 20 == 0):
        best = {r[2] for r in ranking(exact.items(), q, 10, lambda v, q=q: float(v @ exact[q]))}
        own = [r for r in found if r["query_id"] == q]
        assert sorted(r["rank"] for r in own) == list(range(1, 11))
        assert all(abs(r["score"] - exact[q] @ exact[r["vec_id"]]) < 1e-9 for r in own)
        hit, total = hit + len(best & {r["vec_id"] for r in own}), total + 10
    assert hit / total >= 0.9


@pytest.mark.parametrize("search", [annhash.nearest_vectors, topk.largest_products])
def test_few_or_no_candidates(vectors, search):
    _, table = vectors
    few = search(table.where("vec_id in (0, 1, 2, 1000)"), F.col("vec_id") == 0)
    assert sorted(r["vec_id"] for r in few.collect()) == [1, 2]
    assert search(table.where("false"), F.col("vec_id") == 0).collect() == []


@pytest.mark.parametrize("search", [annhash.nearest_vectors, topk.largest_products])
def test_vectors_of_another_length_are_no_candidates(spark, search):
    rows = [(i, [float(i + 1)] * (2 if i % 3 else 4)) for i in range(12)]
    found = search(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") < 2, hits=20).collect()
    near = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 1)}
    assert near == {0: [9, 6, 3], 1: [11, 10, 8, 7, 5, 4, 2]}


def test_blocks_fill_cores_only_while_they_are_large():
    assert block_count(50_000, 512, 16 << 20, 8) == 8
    assert block_count(5_000, 512, 16 << 20, 8) == 1
    assert block_count(100_000_000, 512, 16 << 20, 8) == 3052
