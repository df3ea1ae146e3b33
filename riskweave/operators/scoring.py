"""Scoring arithmetic: weighted z-score component, blend, labels.

Fitted statistics are 25 numbers per kind, so they are inlined into the
expressions as literals: scoring is a narrow projection with no join and no
shuffle, and it stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.catalog import FEATURE_NAMES, FEATURES
from riskweave.config import RiskParams
from riskweave.functions.columns import double_sql

ROUND_PLACES = 4


@dataclass(frozen=True)
class FeatureStats:
    """Per-feature training statistics in catalogue order."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    medians: tuple[float, ...]
    stds: tuple[float, ...]
    sample_count: int = 0

    @classmethod
    def from_frame(cls, stats: DataFrame) -> "FeatureStats":
        rows = sorted(stats.collect(), key=lambda r: r["ordinal"])  # one row per feature
        n = int(rows[0]["n"]) if rows and "n" in rows[0].asDict() else 0
        return cls(tuple(r["feature"] for r in rows), tuple(float(r["mean"]) for r in rows),
                   tuple(float(r["median"]) for r in rows), tuple(float(r["std"]) for r in rows), n)

    def check(self) -> None:
        if list(self.names) != FEATURE_NAMES:
            raise ValueError("statistics do not cover the catalogue features in order")


def weighted_deviations_sql(stats: FeatureStats) -> str:
    """SQL text of the array of ``w * |x - mean| / std`` per feature."""
    parts = [f"abs((CAST(`{n}` AS DOUBLE) - {double_sql(m)}) / {double_sql(s)}) * {double_sql(w)}"
             for n, m, s, w in zip(stats.names, stats.means, stats.stds, (f.weight for f in FEATURES))]
    return "array(" + ", ".join(parts) + ")"


def weighted_deviations(stats: FeatureStats) -> Column:
    """Array of ``w * |x - mean| / std`` per feature."""
    return F.expr(weighted_deviations_sql(stats))


def zscore_component(stats: FeatureStats, top_n: int = 5) -> Column:
    """``min(mean of the top_n weighted deviations / 10, 1)``, unrounded.

    The top values are summed in ascending order, as a sort-then-mean would.
    Built as one SQL expression, so the driver parses it once.
    """
    k = min(top_n, len(stats.names))
    top = f"slice(sort_array({weighted_deviations_sql(stats)}, true), -{k}, {k})"
    mean_top = f"(aggregate({top}, 0D, (acc, x) -> acc + x) / {double_sql(k)})"
    return F.expr(f"least(greatest({mean_top} / 10D, 0D), 1D)")


def blend(if_score: Column, z: Column, params: RiskParams = RiskParams()) -> Column:
    s = F.lit(params.forest_weight) * if_score + F.lit(params.zscore_weight) * z
    return F.least(F.greatest(s, F.lit(0.0)), F.lit(1.0))


def risk_label(score: Column, params: RiskParams = RiskParams()) -> Column:
    """Label from the unrounded score."""
    return (F.when(score >= F.lit(params.high_threshold), F.lit("high"))
            .when(score >= F.lit(params.medium_threshold), F.lit("medium")).otherwise(F.lit("low")))


def rounded(c: Column) -> Column:
    """Half-even rounding to four places."""
    return F.bround(c, ROUND_PLACES)


def score_columns(if_score: Column, z: Column, params: RiskParams = RiskParams()) -> list[Column]:
    """if_score, zscore_component, risk_score (rounded) and risk_label (from unrounded parts)."""
    risk = blend(if_score, z, params)
    return [rounded(if_score).alias("if_score"), rounded(z).alias("zscore_component"),
            rounded(risk).alias("risk_score"), risk_label(risk, params).alias("risk_label")]
