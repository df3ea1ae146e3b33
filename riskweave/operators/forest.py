"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied on Spark.

Fitting:

* Each tree samples ``psi = min(max_samples, n)`` accounts of the whole matrix.
  One hash of an account says in how many trees' samples it is, which is none
  for nearly all accounts of a large matrix; only the others are hashed further.
* Every random draw comes from a generator seeded by ``(seed, tree_id)`` or a
  hash of the account, so the forest does not depend on partitioning or task order.
* The node table (tree, node, feature, threshold, path length at leaves) has
  at most ``n_trees * (2 ** (depth + 1) - 1)`` rows.

Scoring walks one tree after another on Arrow batches (``mapInPandas``): no
shuffle, one pass, and memory that does not depend on the size of a batch.  Calibration takes min and max of the scores over all
training rows; the contamination offset is an approximate percentile of them.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.catalog import FEATURE_NAMES

# Ship this module's functions to Python workers by value, so executors need
# only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649015329
SCORED_TOGETHER = 2048  # accounts; with 300 trees their path lengths take 5 MB

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType(), False),
    T.StructField("node_id", T.IntegerType(), False),
    T.StructField("feature", T.IntegerType(), False),      # -1 at a leaf
    T.StructField("threshold", T.DoubleType(), False),
    T.StructField("size", T.IntegerType(), False),
    T.StructField("depth", T.IntegerType(), False),
    T.StructField("path_length", T.DoubleType(), False),   # depth + c(size) at a leaf, else 0
])


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary search tree of m items."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out = np.where(m == 2, 1.0, out)
    big = m > 2
    safe = np.where(big, m, 3.0)
    out = np.where(big, 2.0 * (np.log(safe - 1.0) + EULER_GAMMA) - 2.0 * (safe - 1.0) / safe, out)
    return out


def max_depth_for(psi: int) -> int:
    return max(1, int(math.ceil(math.log2(max(psi, 2)))))


def _grow_tree(X: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes of one isolation tree in heap numbering (children of i are 2i+1 and 2i+2).

    Grown level by level: per level, the rows are grouped by node, per-node
    minima and maxima come from one ``reduceat``, and every node draws its
    split feature (among its non-constant ones) and threshold at once.
    Returns ``(node, feature, threshold, size, depth, path_length)`` tuples.
    """
    n, d = X.shape
    node_of = np.zeros(n, dtype=np.int64)
    live = np.arange(n)
    out = []
    for depth in range(max_depth + 1):
        if live.size == 0:
            break
        order = live[np.argsort(node_of[live], kind="stable")]
        ids, starts, sizes = np.unique(node_of[order], return_index=True, return_counts=True)
        rows = X[order]
        lo = np.minimum.reduceat(rows, starts, axis=0)
        hi = np.maximum.reduceat(rows, starts, axis=0)
        varying = hi > lo
        n_vary = varying.sum(axis=1)
        split = (n_vary > 0) & (sizes > 1) & (depth < max_depth)
        # The k-th varying feature of each node, k uniform in [0, n_vary).
        k = np.floor(rng.random(ids.size) * np.maximum(n_vary, 1)).astype(np.int64)
        rank = np.cumsum(varying, axis=1) - 1
        feature = np.argmax(varying & (rank == k[:, None]), axis=1)
        f_lo, f_hi = lo[np.arange(ids.size), feature], hi[np.arange(ids.size), feature]
        threshold = f_lo + rng.random(ids.size) * (f_hi - f_lo)
        threshold = np.where(threshold <= f_lo, np.nextafter(f_lo, f_hi), threshold)
        for i in range(ids.size):
            if split[i]:
                out.append((int(ids[i]), int(feature[i]), float(threshold[i]), int(sizes[i]), depth, 0.0))
            else:
                out.append((int(ids[i]), -1, 0.0, int(sizes[i]), depth,
                            depth + float(average_path_length(sizes[i]))))
        # Route the rows of split nodes to their children; rows of leaves stop.
        pos = np.searchsorted(ids, node_of[live])
        go_on = split[pos]
        live = live[go_on]
        pos = pos[go_on]
        right = X[live, feature[pos]] >= threshold[pos]
        node_of[live] = 2 * node_of[live] + 1 + right
    return out


def tree_samples(matrix: DataFrame, n: int, n_trees: int, psi: int, seed: int,
                 features: list[str] = FEATURE_NAMES) -> DataFrame:
    """(tree_id, draw, uid, features): for each tree, the accounts it may sample, from all ``n`` of ``matrix``.

    An account is in each tree's sample with the same small chance, so its number
    of trees is binomial and is found by inverting that distribution at a hash
    of the account.  Which trees they are, further hashes say.  A tree takes the
    ``psi`` accounts with the lowest draws; that it has fewer has a chance below 1e-10.
    """
    chance = min(1.0, (psi + 7.0 * math.sqrt(psi) + 50.0) / max(n, 1))
    upto = np.cumsum([math.comb(n_trees, k) * chance ** k * (1 - chance) ** (n_trees - k) for k in range(n_trees)])
    unit = lambda *of: F.shiftrightunsigned(F.xxhash64(F.lit(seed), *of, "uid"), 11) / F.lit(float(1 << 53))
    drawn = matrix.withColumn("u", unit()).where(F.col("u") >= F.lit(float(upto[0])))
    times = F.size(F.filter(F.array(*(F.lit(float(p)) for p in upto)), lambda p: p <= F.col("u")))
    trees = F.transform(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: F.struct(unit(t).alias("order"), t.alias("tree_id")))
    taken = drawn.withColumn("t", F.explode(F.slice(F.sort_array(trees), 1, times)))
    return taken.select("t.tree_id", unit(F.lit("draw"), "t.tree_id").alias("draw"), "uid", *features)


def fit_trees(matrix: DataFrame, n: int, n_trees: int, psi: int, seed: int,
              features: list[str] = FEATURE_NAMES) -> DataFrame:
    """Grow ``n_trees`` trees, each on its own sample of the whole matrix; returns the node table."""
    depth_limit = max_depth_for(psi)

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree = int(key[0])
        sample = rows.sort_values(["draw", "uid"], kind="mergesort")[features].head(psi).to_numpy(dtype=float)
        nodes = _grow_tree(sample, np.random.default_rng([seed, tree]), depth_limit)
        return pd.DataFrame([(tree, *node) for node in nodes], columns=[f.name for f in NODE_SCHEMA.fields]).astype(
            {"tree_id": "int32", "node_id": "int32", "feature": "int32", "size": "int32", "depth": "int32"})

    return tree_samples(matrix, n, n_trees, psi, seed, features).groupBy("tree_id").applyInPandas(build, NODE_SCHEMA)


@dataclass
class ForestArrays:
    """The trees as complete binary trees of equal depth, to score many accounts at once.

    A leaf above the last level is continued to it, and all below it have its path
    length.  So every account takes the same number of steps in every tree.
    """

    feature: np.ndarray
    threshold: np.ndarray
    path: np.ndarray  # of the last level's nodes
    depth: int
    psi: int

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, psi: int) -> "ForestArrays":
        n_trees, depth = int(nodes["tree_id"].max()) + 1, int(nodes["depth"].max())
        width = 2 ** (depth + 1) - 1
        feature = np.full((n_trees, width), -1, dtype=np.int64)
        threshold = np.zeros((n_trees, width))
        path = np.zeros((n_trees, width))
        t, n = nodes["tree_id"].to_numpy(), nodes["node_id"].to_numpy()
        feature[t, n] = nodes["feature"].to_numpy()
        threshold[t, n] = nodes["threshold"].to_numpy()
        path[t, n] = nodes["path_length"].to_numpy()
        for level in range(depth):
            at = np.arange(2 ** level - 1, 2 ** (level + 1) - 1)
            for child in (2 * at + 1, 2 * at + 2):
                path[:, child] = np.where(feature[:, at] < 0, path[:, at], path[:, child])
        return cls(np.maximum(feature, 0), threshold, path[:, width // 2:].copy(), depth, psi)

    def anomaly(self, X: np.ndarray) -> np.ndarray:
        """s = 2 ** (-mean path length / c(psi)) for every row of X."""
        parts = [self._mean_path(X[i:i + SCORED_TOGETHER]) for i in range(0, len(X), SCORED_TOGETHER)]
        return np.power(2.0, -np.concatenate([np.zeros(0), *parts]) / float(average_path_length(self.psi)))

    def _mean_path(self, X: np.ndarray) -> np.ndarray:
        """Tree by tree, as one tree and these rows stay in the processor's cache."""
        values, first = np.ascontiguousarray(X).ravel(), np.arange(len(X)) * X.shape[1]
        found = np.empty((len(X), len(self.path)))
        for tree, (feature, threshold, path) in enumerate(zip(self.feature, self.threshold, self.path)):
            node = np.zeros(len(X), dtype=np.int64)
            for _ in range(self.depth):
                left = values.take(first + feature.take(node)) < threshold.take(node)
                node = 2 * node + 2 - left
            found[:, tree] = path.take(node - len(path) + 1)
        return found.mean(axis=1)


def anomaly_scores(matrix: DataFrame, nodes: pd.DataFrame, psi: int,
                   features: list[str] = FEATURE_NAMES, keep: list[str] | None = None) -> DataFrame:
    """``uid`` (+ ``keep`` columns) and the raw anomaly score ``s`` in (0, 1] per account."""
    spark = matrix.sparkSession
    f = ForestArrays.from_nodes(nodes, psi)
    # Broadcast plain NumPy arrays: broadcast values go through standard pickle,
    # which cannot ship this module's classes by value.
    shared = spark.sparkContext.broadcast((f.feature, f.threshold, f.path, f.depth, f.psi))
    keep = keep or []
    out_schema = T.StructType([T.StructField("uid", T.StringType())]
                              + [matrix.schema[c] for c in keep]
                              + [T.StructField("s", T.DoubleType())])
    cols = list(dict.fromkeys(["uid", *keep, *features]))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = ForestArrays(*shared.value)
        for b in batches:
            s = forest.anomaly(b[features].to_numpy(dtype=float)) if len(b) else np.zeros(0)
            yield pd.DataFrame({"uid": b["uid"], **{c: b[c] for c in keep}, "s": s})

    return matrix.select(*cols).mapInPandas(score, out_schema)


def calibrated(s_col, s_min: float, s_max: float):
    """Score in [0, 1] against the training range (a zero range gives 1 on the training rows)."""
    rng = s_max - s_min
    if rng == 0:
        rng = 1e-10
    return F.least(F.greatest(F.lit(1.0) - (F.lit(s_max) - s_col) / F.lit(rng), F.lit(0.0)), F.lit(1.0))
