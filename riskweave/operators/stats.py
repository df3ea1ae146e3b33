"""Population statistics of the feature matrix: mean, median and sample std per feature.

The exact median is found without gathering a feature's values in one task:

1. one wide aggregate over the matrix gives, per feature, n, mean, std, min,
   max and an approximate bracket ``[lo, hi]`` from ``percentile_approx``
   whose rank error bound (``n / accuracy``) puts the two middle ranks inside it;
2. a second pass counts the rows below ``lo`` and groups the bracket's values
   (ties collapse into one row with a count);
3. the middle ranks are located by a running count over that small bracket.

If a bracket ever misses (it cannot within the documented error bound), the
feature is recomputed with the bracket widened to ``[min, max]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.catalog import FEATURE_NAMES

STD_FLOOR = 1e-10
ACCURACY = 10_000


def _moments(matrix: DataFrame, features: list[str], exact_median: bool) -> list[dict]:
    """Pass 1: one wide aggregate (no explode) with count, mean, std, min, max and a median bracket."""
    margin = 3.0 / ACCURACY
    aggs = []
    for i, name in enumerate(features):
        c = F.col(name).cast("double")
        aggs += [F.count(c).alias(f"n_{i}"), F.avg(c).alias(f"mean_{i}"), F.stddev_samp(c).alias(f"std_{i}"),
                 F.min(c).alias(f"min_{i}"), F.max(c).alias(f"max_{i}")]
        if exact_median:
            aggs.append(F.percentile_approx(c, F.array(F.lit(max(0.0, 0.5 - margin)), F.lit(min(1.0, 0.5 + margin))),
                                            ACCURACY).alias(f"br_{i}"))
        else:
            aggs.append(F.percentile_approx(c, 0.5, ACCURACY).alias(f"med_{i}"))
    r = matrix.agg(*aggs).first()
    out = []
    for i, name in enumerate(features):
        vmin, vmax = r[f"min_{i}"], r[f"max_{i}"]
        std = r[f"std_{i}"]
        out.append({
            "feature": name, "ordinal": i + 1, "n": int(r[f"n_{i}"]),
            # A constant feature's mean is that value exactly (a running sum would drift).
            "mean": vmin if vmin is not None and vmin == vmax else r[f"mean_{i}"],
            "std": STD_FLOOR if std == 0 else std, "vmin": vmin, "vmax": vmax,
            "bracket": r[f"br_{i}"] if exact_median else None,
            "median": None if exact_median else r[f"med_{i}"],
        })
    return out


def _exact_median(matrix: DataFrame, features: list[str],
                  bounds: dict[str, tuple[float, float, int]]) -> dict[str, float | None]:
    """Pass 2: the median of each feature from its values within ``[lo, hi]``.

    Rows below ``lo`` are only counted (one wide aggregate); values inside the
    bracket are exploded, grouped with their counts and ranked per feature on
    the executors, and only the rows holding the middle ranks come back.
    Returns None for a feature whose bracket missed a middle rank.
    """
    names = [f for f in features if f in bounds]
    below_row = matrix.agg(*[F.count_if(F.col(f).cast("double") < F.lit(float(bounds[f][0]))).alias(f)
                             for f in names]).first()
    below = {f: int(below_row[f]) for f in names}
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                               F.lit(float(bounds[f][0])).alias("lo"), F.lit(float(bounds[f][1])).alias("hi"))
                      for f in names])
    inside = F.filter(cells, lambda c: (c["value"] >= c["lo"]) & (c["value"] <= c["hi"]))
    counted = (matrix.select(F.inline(inside)).groupBy("feature", "value")
               .agg(F.count(F.lit(1)).alias("c")))
    f = F.col("feature")
    offset = F.lit(0).cast("bigint")
    k1 = F.lit(None).cast("bigint")
    k2 = F.lit(None).cast("bigint")
    for name in names:
        n = bounds[name][2]
        offset = F.when(f == name, F.lit(below[name])).otherwise(offset)
        k1 = F.when(f == name, F.lit((n - 1) // 2)).otherwise(k1)
        k2 = F.when(f == name, F.lit(n // 2)).otherwise(k2)
    # The bracket holds a small, bounded share of each feature's values, so a
    # window per feature over it stays small.
    w = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("upto", offset + F.sum("c").over(w))

    def covers(k: Column) -> Column:
        return (F.col("upto") - F.col("c") <= k) & (k < F.col("upto"))

    picked = ranked.where(covers(k1) | covers(k2)).select(
        "feature", "value", covers(k1).alias("is_k1"), covers(k2).alias("is_k2")).collect()
    out: dict[str, float | None] = {}
    for name in names:
        a = [r["value"] for r in picked if r["feature"] == name and r["is_k1"]]
        b = [r["value"] for r in picked if r["feature"] == name and r["is_k2"]]
        out[name] = (a[0] + b[0]) / 2 if a and b else None
    return out


def population_stats(matrix: DataFrame, exact_median: bool = True, min_rows: int = 2,
                     features: list[str] = FEATURE_NAMES) -> DataFrame:
    """One row per feature in catalogue order: feature, ordinal, mean, median, std, n.

    Raises when the matrix has fewer than ``min_rows`` rows.  Call on a
    persisted or checkpointed matrix: it is read two or three times.  Only
    per-feature summaries and the middle-rank rows reach the driver.
    """
    rows = _moments(matrix, features, exact_median)
    n = min(r["n"] for r in rows) if rows else 0
    if n < min_rows:
        raise ValueError(f"population statistics need at least {min_rows} rows, got {n}")
    if exact_median:
        med = _exact_median(matrix, features, {r["feature"]: (r["bracket"][0], r["bracket"][1], r["n"]) for r in rows})
        missed = {r["feature"]: (r["vmin"], r["vmax"], r["n"]) for r in rows if med.get(r["feature"]) is None}
        if missed:
            med.update(_exact_median(matrix, features, missed))
        for r in rows:
            r["median"] = med[r["feature"]]
    spark = matrix.sparkSession
    data = [(r["feature"], int(r["ordinal"]), float(r["mean"]), float(r["median"]), float(r["std"]), int(r["n"]))
            for r in rows]
    return spark.createDataFrame(data, "feature string, ordinal int, mean double, median double, "
                                       "std double, n bigint")
