"""Exact top-k search by inner product, pruned with segment statistics.

Cut vectors into segments of equal length.  From a segment's mean and standard
deviation alone follows a lower bound on the distance between two vectors: with
``n`` components, ``q . x`` is at most ``n * (mean_q * mean_x + dev_q * dev_x)``,
summed over the segments.  Finer segments give tighter bounds.  Blocks of queries
are held against blocks of vectors; bounds are computed coarse to fine for all
pairs of a block at once, and only pairs that can still reach the top ``k`` get
their exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.session import checkpointed

QUERY_BLOCK, VECTOR_BLOCK = 512, 8192
LEVELS = (1, 4, 16)  # segments at each resolution


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products are the upper bounds of those of ``vectors`` (rows, components)."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    roots = np.sqrt([p.shape[1] for p in parts])
    return np.hstack([np.stack([p.mean(axis=1) if p.size else p.sum(axis=1) for p in parts], 1) * roots,
                      np.stack([p.std(axis=1) if p.size else p.sum(axis=1) for p in parts], 1) * roots])


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's ``k`` best vectors of the block, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    exact = np.float64 if np.abs(queries).max(initial=0).astype(float) * np.abs(vectors).max(initial=0) * max(
        1, queries.shape[1]) < 2 ** 52 else np.int64
    q, x = queries.astype(float), vectors.astype(float)
    own = query_ids[:, None] == ids
    slack = 1e-9 * (1 + np.linalg.norm(q, axis=1).max() * np.linalg.norm(x, axis=1).max())
    bound = segment_statistics(q, LEVELS[0]) @ segment_statistics(x, LEVELS[0]).T
    floor = np.full(len(q), -np.inf)
    if len(ids) > k + 1:  # k exact scores give a floor that the k best cannot fall below
        tried = np.argpartition(-np.where(own, -np.inf, bound), k, axis=1)[:, :k]
        floor = np.einsum("qkd,qd->qk", x[tried], q).min(axis=1) - slack
    alive = ~own & (bound + slack >= floor[:, None])
    for segments in LEVELS[1:]:
        columns = np.flatnonzero(alive.any(axis=0))
        bound = segment_statistics(q, segments) @ segment_statistics(x[columns], segments).T
        alive[:, columns] &= bound + slack >= floor[:, None]
    columns = np.flatnonzero(alive.any(axis=0))
    scores = queries.astype(exact) @ vectors[columns].astype(exact).T
    found = []
    for i, row in enumerate(scores):
        at = np.flatnonzero(alive[i, columns])
        if len(at) > k:
            least = np.partition(row[at], len(at) - k)[len(at) - k]
            at = at[row[at] >= least]
        at = at[np.argsort(-row[at], kind="stable")[:k]]
        found.append((np.full(len(at), query_ids[i]), ids[columns[at]], row[at].astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found))


def whole_components(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(vector.isNotNull() & ok, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Blocks of about ``rows`` vectors: their number, ids and components, one after another."""
    n = max(1, -(-vectors.count() // rows))
    return (vectors.groupBy(F.pmod(F.xxhash64("id", F.lit(name)), F.lit(n)).alias(name))
            .agg(F.collect_list(F.struct("id", "v")).alias("rows"))
            .select(name, F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.v").alias(f"{name}_values")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the highest inner product with each query row.

    ``vectors`` has an id and ``v``, an array of whole numbers; rows where either
    is null take no part.  ``is_query`` picks the query rows; a query is not held
    against rows with its own id.  Ties go to smaller ids.  Shorter vectors count
    as followed by zeros.  Scores must fit 64 bits.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & F.col("v").isNotNull())
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    padded = F.slice(F.concat("v", F.array_repeat(F.lit(0).cast("long"), width)), 1, width) if width else F.col("v")
    rows = checkpointed(rows.select(F.col(id_col).alias("id"), padded.alias("v"), is_query.alias("is_query")))
    queries = _blocks(rows.where("is_query"), QUERY_BLOCK, "query")
    blocks = checkpointed(_blocks(rows, VECTOR_BLOCK, "block"))
    n = blocks.agg(F.max("block")).first()[0] or 0
    pairs = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n).cast("long")))).join(
        blocks, "block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                q, x = (np.asarray(v, np.int64).reshape(len(i), width)
                        for i, v in ((p.query_ids, p.query_values), (p.block_ids, p.block_values)))
                found = best_in_block(np.asarray(p.query_ids), q, np.asarray(p.block_ids), x, k)
                yield pd.DataFrame(dict(zip(("query_id", "id", "score"), found)))

    best = pairs.mapInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
