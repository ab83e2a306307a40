import numpy as np
import pytest
from pyspark.sql import functions as F

from periodlens.llm import top_matches
from periodlens.llm.vectors import fixed_point

SCHEMA = "vec_id long, vector array<float>, row string, block string, score string"


def expected(rows, every, k):
    """Best matches by comparing all pairs of the valid rows."""
    found = []
    valid = [(key, np.floor(256 * np.array(v, np.float32).astype(float))) for key, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    for i, (key, query) in enumerate(valid):
        if key is not None and key % every == 0:
            scores = [(-int(query @ v), other is not None, other or 0) for j, (other, v) in enumerate(valid) if j != i and len(v) == len(query)]
            found += [(key, rank, other if known else None, -score) for rank, (score, known, other) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def search(spark, rows, every=3, k=5):
    frame = spark.createDataFrame([(key, vector, "x", "x", "x") for key, vector in rows], SCHEMA)
    vectors = fixed_point(frame, "vec_id", "vector", 256)
    return sorted((tuple(row) for row in top_matches.top_matches(vectors, F.col("vec_id") % every == 0, k).collect()), key=str)


@pytest.mark.parametrize("few", [0, 1 / 16, 1])
def test_reading_may_stop_at_any_depth(monkeypatch, few):
    monkeypatch.setattr(top_matches, "FEW", few)
    vectors = np.random.default_rng(2).integers(-50, 50, (400, 5)).astype(float)
    block = top_matches.Block(np.arange(400), vectors)
    for i, (places, scores) in enumerate(block.best(np.arange(20), vectors[:20], 4)):
        others = -(vectors @ vectors[i])
        others[i] = np.inf
        assert places.tolist() == np.argsort(others, kind="stable")[:4].tolist()
        assert scores.tolist() == np.sort(-others)[::-1][:4].tolist()


def test_matches_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(top_matches, "LEAST_BLOCK_ROWS", 50)
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 6)) * [3, 2, 1, 1, 0.1, 0])]
    rows += [(1000 + i, [0.5, -0.25, 1.0, 0.0, 0.0, 2.0]) for i in range(90)]  # many equal vectors
    rows += [(6, rows[6][1]), (6, rows[7][1]), (None, rows[8][1]), (9000, [1.0, 2.0]), (9001, [1.0, 3.0]), (9003, [0.0])]
    rows += [(3, None), (6, []), (9, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (12, [float("nan")] * 6), (15, [float("inf")] + [0.0] * 5)]
    assert search(spark, rows) == expected(rows, 3, 5)


def test_fewer_rows_than_asked_for(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])]
    assert search(spark, rows) == expected(rows, 3, 5)
    assert search(spark, rows[:1]) == []
    assert search(spark, []) == []
