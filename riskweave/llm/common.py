"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table that is sent to every executor, in rows of a few numbers each
# (tens of megabytes); larger ones are joined by shuffling.
BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` (checkpointed, narrow) has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def counted_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if its counted size allows it, else as it is.

    Without the hint the join shuffles, and adaptive execution splits hot keys;
    ``df`` should be checkpointed, so that nothing stands between it and the shuffle.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def hash_unit(seed: int, *cols: Column | str) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the values of ``cols``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def text_fold(id_col: Column | str, folds: int) -> Column:
    """crc32 of the id's decimal text, modulo ``folds``; null for a null id."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def class_sample(rows: DataFrame, label: str, key: str, per_class: int, seed: int = 42) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, picked by a hash of ``key``.

    Classes with fewer rows are taken whole.  The number of classes must suit a
    model that is held in memory.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    rate = F.lit(0.0)
    for value, n in counts.items():
        rate = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_class / n))).otherwise(rate)
    return rows.where(hash_unit(seed, key) < rate)
