import numpy as np
import pytest

from kraal.llm import inner_product
from kraal.llm.inner_product import top_products, whole_vectors


def brute(queries, rows, k):
    out = set()
    for q, a in queries:
        scored = sorted((-sum(int(x) * int(y) for x, y in zip(a, b)), i) for i, b in rows if i != q and len(a) == len(b))[:k]
        out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)}
    return out


@pytest.mark.parametrize("spread", [1.0, 0.01])
def test_equals_brute_force_with_ties_and_copies(spark, monkeypatch, spread):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + spread * draw.normal(size=8)).tolist()) for i in range(900)]
    rows += [(i, rows[0][1]) for i in range(900, 1200)]
    monkeypatch.setattr(inner_product, "LEAF_ROWS", 16)
    monkeypatch.setattr(inner_product, "BLOCK_QUERIES", 20)
    whole = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)).cache()
    plain = [(r.vec_id, r.vector) for r in whole.collect()]
    found = {tuple(r) for r in top_products(whole.where("vec_id % 25 = 0"), whole).collect()}
    assert found == brute([r for r in plain if r[0] % 25 == 0], plain, 5)


def test_repeated_queries_count_once_and_each_vector_of_an_id_has_its_ranking(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.integers(-99, 99, 4).astype(float).tolist()) for i in range(60)]
    queries = [rows[0], rows[0], rows[1], (1, rows[2][1])]
    frame = lambda some: spark.createDataFrame(some, "vec_id long, vector array<double>")
    found = [tuple(r) for r in top_products(frame(queries), frame(rows)).collect()]
    assert len(found) == 15 and set(found) == brute(queries, rows, 5)


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.5]), (2, [0.5, -0.001]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (7, []), (8, [2.0]), (None, [1.0, 1.0]), (9, [3e9, 3e9]), (10, [3e9, 3e9])]
    whole = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: r.vector for r in whole.collect()}[2] == [128.0, -1.0]
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(whole, whole).collect()}
    assert found[2, 3] == (1, 256 * 128 - 128)
    assert found[9, 1] == (10, 2 * (256 * 3 * 10**9) ** 2) or found[9, 1] == (10, 2**63 - 1)
    assert {q for q, _ in found} == {1, 2, 9, 10}


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert top_products(none, none).collect() == []
