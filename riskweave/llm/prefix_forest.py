"""Approximate nearest neighbours with a forest of sorted hash strings.

In each tree a vector has a long hash string: on which sides of random planes it
lies.  Sorted, vectors with a long common prefix stand together, so all that
share a prefix with a query are one stretch of the array.  A query first looks at
the longest prefixes and then goes up, one letter at a time in all trees at once,
until their stretches hold as many vectors as wanted.  Those are scored exactly.

How many are wanted depends on the vectors: near-random ones need a large share
of all, clustered ones few.  :func:`plan` measures it on a few queries that are
held against every vector.

The sorted arrays are cut into cells of bounded size, which many tasks search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.common import hash_unit
from riskweave.session import checkpointed

LETTERS = 56  # bits of a hash string
CELL_VALUES = 1 << 21  # components of the vectors in one cell
CELL_QUERIES = 4096
SAMPLE = 1 << 16  # hash strings that tell how many vectors share a prefix, and where to cut the arrays
TRIALS = 200  # queries that are held against every vector


def _stack(vectors: pd.Series, width: int) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.empty((0, width))


@dataclass(frozen=True)
class Forest:
    """Planes of every tree, sorted samples of its hash strings, and where its array is cut."""

    planes: np.ndarray  # (components + 1, trees * LETTERS)
    longest: float
    rows: int
    samples: np.ndarray  # (trees, sampled vectors)
    cuts: np.ndarray  # (trees, cells - 1)
    wanted: int = 0

    def strings(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """(vectors, trees) hash strings as whole numbers.

        A further component makes all vectors equally long and is zero in
        queries, so that the smallest angle is the largest inner product.
        """
        size = np.linalg.norm(vectors, axis=1, keepdims=True)
        rest = np.zeros_like(size) if queries else np.sqrt(np.maximum(0, self.longest ** 2 - size ** 2))
        sides = np.hstack([vectors, rest]) @ self.planes > 0
        packed = np.packbits(sides.reshape(len(vectors), self.planes.shape[1] // LETTERS, LETTERS), axis=2).astype(np.int64)
        return (packed << (8 * np.arange(LETTERS // 8)[::-1])).sum(axis=2)

    def stretch(self, strings: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last string that has the same ``level`` letters in front."""
        low = np.left_shift(np.int64(1), LETTERS - level) - 1
        return strings & ~low, strings | low

    def levels(self, strings: np.ndarray, wanted: int) -> np.ndarray:
        """The longest prefix at which the trees together hold ``wanted`` vectors, for each query."""
        level, left = np.zeros(len(strings), np.int64), np.arange(len(strings))
        for letters in range(LETTERS, 0, -1):
            first, last = self.stretch(strings[left], np.int64(letters))
            found = sum(np.searchsorted(s, b, "right") - np.searchsorted(s, a) for s, a, b in zip(self.samples, first.T, last.T))
            enough = found * (self.rows / max(1, self.samples.shape[1])) >= wanted
            level[left[enough]] = letters
            left = left[~enough]
        return level

    def cells(self, strings: np.ndarray) -> np.ndarray:
        """Number of the cell that holds each string of each tree."""
        per_tree = self.cuts.shape[1] + 1
        return np.stack([np.searchsorted(c, s, "right") + t * per_tree for t, (c, s) in enumerate(zip(self.cuts, strings.T))], 1)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, and of any that rounding may have put just below."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    return np.flatnonzero(scores >= least - 1e-12 * (1 + abs(least)))


def _scored(query: np.ndarray, vectors: np.ndarray, ids: list, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the ``k`` best of the vectors ``at``, each with all of its ids."""
    scores = (vectors[at] * query).sum(axis=1)  # the same sum wherever a vector turns up, unlike a matrix product
    names = np.concatenate([ids[i] for i in at]) if len(at) else np.empty(0, np.int64)
    scores = np.repeat(scores, [len(ids[i]) for i in at])
    order = np.lexsort((names, -scores))[:k]
    return names[order], scores[order]


def _exact(vectors: DataFrame, queries: np.ndarray, k: int) -> DataFrame:
    """(query, v, score): the ``k`` best vectors for a few queries, by looking at all."""
    kind = vectors.schema["v"].dataType.simpleString()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = _stack(rows["v"], queries.shape[1])
            scores = queries @ x.T
            for q, row in enumerate(scores):
                at = _best(row, k)
                yield pd.DataFrame({"query": q, "v": rows["v"].iloc[at], "score": row[at]})

    found = vectors.select("v").mapInPandas(search, f"query int, v {kind}, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k)


def plan(vectors: DataFrame, queries: DataFrame, k: int = 20, *, trees: int = 8, recall: float = 0.95, seed: int = 42) -> Forest:
    """Draw the planes, sample hash strings and find how many vectors a query must look at for ``recall``.

    Both tables have an id and ``v``; all vectors are equally long, finite and not zero.
    """
    head = vectors.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width"), F.max(
        F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))).alias("square")).first()
    rows, width = head["n"], head["width"] or 0
    random = np.random.default_rng(seed)
    frames = [np.linalg.qr(random.standard_normal((width + 1, width + 1)))[0] for _ in range(-(-trees * LETTERS // (width + 1)))]
    planes = np.hstack(frames)[:, :trees * LETTERS]
    bare = Forest(planes, float(head["square"] or 0) ** 0.5, rows, np.empty((trees, 0), np.int64), np.empty((trees, 0), np.int64))
    pick = lambda df, n, size: _stack(df.where(hash_unit(seed, "id") < n / max(1, size)).select("v").toPandas()["v"], width)
    strings = np.sort(bare.strings(pick(vectors, SAMPLE, rows)), axis=0).T
    cells = max(1, -(-rows * max(1, width) // CELL_VALUES))
    at = (np.arange(1, cells) * strings.shape[1]) // cells
    forest = Forest(planes, bare.longest, rows, strings, strings[:, at] if strings.shape[1] else bare.cuts)
    trials = pick(queries, TRIALS, queries.count())
    if not len(trials):
        return forest
    true = _exact(vectors, trials, k + 1).toPandas()
    own, near = forest.strings(trials, queries=True), forest.strings(_stack(true["v"], width))
    asked = true["query"].to_numpy()
    wanted, most = k + 1, trees * rows
    while wanted < most:
        level = forest.levels(own, wanted)
        first, last = forest.stretch(own, level[:, None])
        if ((near >= first[asked]) & (near <= last[asked])).any(axis=1).mean() >= recall:
            break
        wanted = wanted * 5 // 4 + 1
    return Forest(planes, forest.longest, rows, strings, forest.cuts, min(wanted, most))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and no component null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(rows: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", *,
            trees: int = 8, recall: float = 0.95, seed: int = 42) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows found with the largest inner product with each query row.

    ``is_query`` picks the query rows; a query is not held against rows with its
    own id.  Ties go to smaller ids.  Rows without an id or with a vector that is
    not :func:`usable` take no part.  Repeated rows count once.  Vectors must be
    equally long.  Ids are whole numbers.
    """
    valid = checkpointed(rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), is_query.alias("asks"))
                         .where(F.col("id").isNotNull() & usable(F.col("v"))))
    # Equal vectors are one vector with several ids, of which a query can need k and its own.
    first = Window.partitionBy("v").orderBy("id")
    vectors = checkpointed(valid.select("id", "v").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
                           .groupBy("v").agg(F.min("id").alias("id"), F.array_sort(F.collect_list("id")).alias("ids")))
    asking = valid.where("asks").select("id", "v").distinct()
    queries = checkpointed(asking.groupBy("v").agg(F.min("id").alias("id")))
    forest = plan(vectors, queries, k, trees=trees, recall=recall, seed=seed)
    width, kind = forest.planes.shape[0] - 1, rows.schema[vector_col].dataType.simpleString()

    @F.pandas_udf("array<struct<cell: int, string: long>>")
    def places(v: pd.Series) -> pd.Series:
        strings = forest.strings(_stack(v, width))
        return pd.Series([[{"cell": c, "string": s} for c, s in zip(*r)] for r in zip(forest.cells(strings).tolist(), strings.tolist())])

    entries = checkpointed(vectors.select("id", "ids", "v", F.explode(places("v")).alias("p")).select("id", "ids", "v", "p.*"))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every cell that holds a part of a query's stretches."""
        for part in batches:
            strings = forest.strings(_stack(part["v"], width), queries=True)
            level = forest.levels(strings, forest.wanted)
            first, last = forest.stretch(strings, level[:, None])
            low, high = forest.cells(first), forest.cells(last)
            high[level == 0, 1:] = low[level == 0, 1:] - 1  # without a common letter, one tree has all vectors
            n = (high - low + 1).ravel()
            of = np.repeat(np.arange(n.size), n)
            cell = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + low.ravel()[of]
            yield pd.DataFrame({"cell": cell, "first": first.ravel()[of], "last": last.ravel()[of]}).join(
                part.iloc[of // low.shape[1]].reset_index(drop=True))

    routed = checkpointed(queries.select("id", "v").mapInPandas(route, f"cell int, first long, last long, id long, v {kind}"))
    # A cell with more vectors (many share a string) or more queries than planned is searched tile by tile.
    sizes = entries.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(2 * max(1, CELL_VALUES // max(1, width)))).alias("parts")).join(
        routed.groupBy("cell").agg(F.ceil(F.count("*") / CELL_QUERIES).alias("turns")), "cell")
    sizes = F.broadcast(checkpointed(sizes))  # a row for each cell, that is for some ten thousand vectors
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    vector_side = entries.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("turn", every("turns"))
    query_side = routed.join(sizes, "cell").withColumn("turn", F.pmod(F.xxhash64("id"), "turns")).withColumn("part", every("parts"))
    tile = ["cell", "part", "turn"]

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("string", ignore_index=True)
        x, q, ids, strings = _stack(held["v"], width), _stack(asked["v"], width), held["ids"].to_numpy(), held["string"].to_numpy()
        found = []
        asked["from"], asked["to"] = np.searchsorted(strings, asked["first"]), np.searchsorted(strings, asked["last"], "right")
        for (a, b), same in asked.groupby(["from", "to"]).indices.items():  # queries with one prefix share a stretch
            for some in np.array_split(same, -(-len(same) // 256)):
                for i, row in zip(some, q[some] @ x[a:b].T):
                    names, scores = _scored(q[i], x, ids, a + _best(row, k + 1), k + 1)
                    found.append(pd.DataFrame({"query": asked["id"].iat[i], "id": names, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "id": [], "score": []})

    scored = vector_side.select(*tile, "string", "ids", "v").groupBy(*tile).cogroup(
        query_side.select(*tile, "first", "last", "id", "v").groupBy(*tile)).applyInPandas(search, "query long, id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = (scored.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
            .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "id", "score"))).alias("best")))
    answers = checkpointed(queries.join(best, queries["id"] == best["query"]).select("v", "best"))
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("query_id")), 1, k)
    return (asking.withColumnRenamed("id", "query_id").join(answers, "v").select("query_id", F.posexplode(others).alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias(id_col), "b.score"))
