import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import prefix_forest


def plain_search(rows, k):
    """Every query against every row, ties to smaller ids."""
    found = {}
    for q, v in rows.items():
        if q % 20 == 0:
            scores = sorted((-float(np.dot(np.float64(v), np.float64(w))), i) for i, w in rows.items() if i != q)
            found[q] = [(i, -s) for s, i in scores[:k]]
    return found


def answers(spark, rows, **settings):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    found = {}
    for r in prefix_forest.nearest(df.drop("score"), F.col("vec_id") % 20 == 0, **settings).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return found


@pytest.mark.parametrize("groups", [0, 60])
def test_recall_and_scores_against_plain_search(spark, groups):
    random = np.random.default_rng(1)
    v = random.standard_normal((3000, 16))
    if groups:
        v = 0.2 * v + random.standard_normal((groups, 16))[random.integers(0, groups, 3000)]
    v = v.astype(np.float32)
    got = answers(spark, [(i, x.tolist(), 0) for i, x in enumerate(v)], k=10)
    want = plain_search(dict(enumerate(v)), 10)
    assert got.keys() == want.keys() and all(len(g) == 10 for g in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 10 for q in want]) >= 0.9
    for q, found in got.items():
        for i, score in found:
            assert score == pytest.approx(float(v[q].astype(float) @ v[i].astype(float)), abs=1e-12)
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))


def test_a_third_of_all_rows_are_copies(spark):
    random = np.random.default_rng(2)
    v = random.standard_normal((600, 8)).astype(np.float32)
    v[100:300] = 9 * v[100]
    got = answers(spark, [(i, x.tolist(), 0) for i, x in enumerate(v)], k=5)
    assert [i for i, _ in got[100]] == [101, 102, 103, 104, 105]
    assert [i for i, _ in got[200]] == [100, 101, 102, 103, 104]


def test_odd_rows_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 0), (0, [1.0, 0.0], 0), (1, [0.5, 0.5], 0), (2, None, 0), (3, [0.0, 0.0], 0), (4, [float("nan"), 1.0], 0),
            (5, [1.0, None], 0), (None, [1.0, 1.0], 0), (20, [0.0, 1.0], 0), (40, None, 0), (7, [float("inf"), 1.0], 0)]
    assert answers(spark, rows, k=3) == {0: [(1, 0.5), (20, 0.0)], 20: [(1, 0.5), (0, 0.0)]}
    assert answers(spark, []) == {}


def test_small_cells_give_the_same_answers(spark, monkeypatch):
    v = np.random.default_rng(3).standard_normal((500, 4)).astype(np.float32)
    rows = [(i, x.tolist(), 0) for i, x in enumerate(v)]
    whole = answers(spark, rows, k=4, recall=1.0)
    monkeypatch.setattr(prefix_forest, "CELL_VALUES", 128)
    monkeypatch.setattr(prefix_forest, "CELL_QUERIES", 3)
    assert answers(spark, rows, k=4, recall=1.0) == whole
