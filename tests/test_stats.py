"""Population statistics: exact median without gathering a feature in one task."""

import numpy as np
import pandas as pd
import pytest

from riskweave.operators.stats import population_stats


def _stats(spark, pdf, **kw):
    df = spark.createDataFrame(pdf)
    cols = [c for c in pdf.columns if c != "uid"]
    return {r["feature"]: r for r in population_stats(df, features=cols, **kw).collect()}


@pytest.mark.parametrize("n", [2, 3, 10, 1001, 5000])
def test_exact_median_and_moments(spark, n):
    rng = np.random.default_rng(n)
    pdf = pd.DataFrame({"uid": [str(i) for i in range(n)],
                        "x": rng.normal(size=n), "ties": rng.integers(0, 3, size=n).astype(float),
                        "const": np.full(n, 0.1)})
    got = _stats(spark, pdf)
    for c in ["x", "ties", "const"]:
        assert got[c]["median"] == pytest.approx(float(np.median(pdf[c])), abs=0)
        assert got[c]["mean"] == pytest.approx(float(pdf[c].mean()), rel=1e-12)
    assert got["const"]["mean"] == 0.1
    assert got["const"]["std"] == 1e-10
    assert got["x"]["std"] == pytest.approx(float(pdf["x"].std(ddof=1)), rel=1e-9)


def test_needs_two_rows(spark):
    with pytest.raises(ValueError):
        _stats(spark, pd.DataFrame({"uid": ["a"], "x": [1.0]}))


def test_approximate_median_rank(spark):
    n = 4000
    x = np.random.default_rng(3).permutation(n).astype(float)
    got = _stats(spark, pd.DataFrame({"uid": [str(i) for i in range(n)], "x": x}), exact_median=False)
    rank = np.searchsorted(np.sort(x), got["x"]["median"])
    assert abs(rank - n / 2) <= 0.01 * n


def test_bracket_miss_is_detected_and_full_range_recovers(spark):
    from riskweave.operators.stats import _exact_median
    x = np.arange(101, dtype=float)
    df = spark.createDataFrame(pd.DataFrame({"uid": [str(i) for i in range(101)], "x": x}))
    assert _exact_median(df, ["x"], {"x": (80.0, 90.0, 101)}) == {"x": None}
    assert _exact_median(df, ["x"], {"x": (0.0, 100.0, 101)}) == {"x": 50.0}
