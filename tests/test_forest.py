"""Isolation forest: path-length arithmetic, determinism, planted outliers."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskweave.operators.forest import (
    ForestArrays, anomaly_scores, average_path_length, fit_trees, max_depth_for, tree_samples,
)


def test_average_path_length():
    assert average_path_length(1) == 0
    assert average_path_length(2) == 1
    assert float(average_path_length(256)) == pytest.approx(10.24477, abs=1e-5)


def test_hand_built_tree():
    # One tree: root splits feature 0 at 0.5; left is a leaf of 1 row, right a leaf of 3 rows.
    nodes = pd.DataFrame({
        "tree_id": [0, 0, 0], "node_id": [0, 1, 2], "feature": [0, -1, -1], "threshold": [0.5, 0.0, 0.0],
        "size": [4, 1, 3], "depth": [0, 1, 1],
        "path_length": [0.0, 1.0, 1.0 + float(average_path_length(3))]})
    f = ForestArrays.from_nodes(nodes, psi=4)
    s = f.anomaly(np.array([[0.1], [0.9]]))
    c4 = float(average_path_length(4))
    assert s[0] == pytest.approx(2 ** (-1.0 / c4))
    assert s[1] == pytest.approx(2 ** (-(1.0 + float(average_path_length(3))) / c4))


def test_memory_for_scoring_does_not_grow_with_the_batch():
    rng = np.random.default_rng(5)
    depth, trees = 8, 300
    inner = 2 ** depth - 1
    node = np.arange(2 * inner + 1)
    leaf = node >= inner
    one = pd.DataFrame({"node_id": node, "feature": np.where(leaf, -1, node % 5), "threshold": rng.normal(size=len(node)),
                        "size": 1, "depth": np.floor(np.log2(node + 1)).astype(int), "path_length": np.where(leaf, 8.0 + node % 3, 0.0)})
    forest = ForestArrays.from_nodes(pd.concat([one.assign(tree_id=t) for t in range(trees)]), psi=256)
    peaks = []
    for rows in (4_000, 40_000):
        x = rng.normal(size=(rows, 5))
        tracemalloc.start()
        forest.anomaly(x)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < peaks[0] + 40_000 * 8 * 4


def _data(spark, n=400, planted=0, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    if planted:
        x[:planted] += 12.0
    pdf = pd.DataFrame(x, columns=["a", "b", "c"])
    pdf.insert(0, "uid", [f"u{i}" for i in range(n)])
    return spark.createDataFrame(pdf)


def test_same_forest_on_any_partitioning(spark):
    df = _data(spark)
    feats = ["a", "b", "c"]
    one = fit_trees(df.coalesce(1), 400, 20, 64, 3, feats).toPandas()
    many = fit_trees(df.repartition(7), 400, 20, 64, 3, feats).toPandas()
    key = ["tree_id", "node_id"]
    pd.testing.assert_frame_equal(one.sort_values(key).reset_index(drop=True),
                                  many.sort_values(key).reset_index(drop=True))
    assert one["depth"].max() <= max_depth_for(64)


def test_planted_outliers_rank_first(spark):
    feats = ["a", "b", "c"]
    train = _data(spark, n=500)
    nodes = fit_trees(train, 500, 100, 256, 42, feats).toPandas()
    test = _data(spark, n=500, planted=5, seed=11)
    s = anomaly_scores(test, nodes, 256, feats).orderBy(F.col("s").desc()).limit(5).collect()
    assert {r["uid"] for r in s} == {f"u{i}" for i in range(5)}


def test_every_tree_samples_the_whole_matrix(spark):
    df = spark.range(20_000).selectExpr("cast(id AS string) AS uid", "cast(id AS double) AS a")
    drawn = tree_samples(df, 20_000, 50, 64, 1, ["a"]).toPandas()
    sizes = drawn.groupby("tree_id").size()
    assert len(sizes) == 50 and sizes.min() >= 64 and sizes.max() < 300
    assert drawn["uid"].nunique() > 0.9 * 20_000 * (1 - (1 - sizes.mean() / 20_000) ** 50)
    halves = drawn.groupby("tree_id")["a"].mean()
    assert ((halves > 7_000) & (halves < 13_000)).all()
