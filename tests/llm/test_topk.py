import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import topk


@pytest.mark.parametrize("spread", [1.0, 0.02])
def test_matches_plain_search(spark, monkeypatch, spread):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 20)
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 150)
    rng = np.random.default_rng(11)
    x = np.repeat(rng.normal(size=(60, 24)), 10, axis=0) + spread * rng.normal(size=(600, 24))
    x[100:220] = x[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(600, None), (601, [1.0] * 23 + [None]), (602, [float("nan")] * 24), (603, [float("inf")] * 24), (620, [0.5]), (640, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = topk.top_k(df.select("vec_id", topk.whole_components(F.col("embedding")).alias("v")), F.col("vec_id") % 20 == 0, k=7)
    whole = {i: np.floor(64 * np.pad(np.array(v, np.float32).astype(float), (0, 24 - len(v)))).astype(int)
             for i, v in rows[:600] + rows[-2:]}
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3, -4])], "vec_id long, v array<long>")
    assert [tuple(r) for r in topk.top_k(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, -5)]
    assert topk.top_k(df.limit(0), F.col("vec_id") == 0).count() == 0
