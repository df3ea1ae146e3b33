import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskweave.llm import mixing


def test_shares_reach_their_targets(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 10).alias("text"),
        F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 == 1, F.lit(None)).otherwise("large").alias("source"))
    got = mixing.mix_sources(docs, weights={"small": 3, "large": 1}, copy_col="copy")
    counts = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert set(counts) == {"small", "large"}
    assert counts["small"] == pytest.approx(15_000, rel=0.03) and counts["large"] == pytest.approx(5_000, rel=0.05)
    assert got.groupBy("doc_id", "copy").count().where("count > 1").isEmpty()
    times = Counter(Counter(r["doc_id"] for r in got.where("source = 'large'").collect()).values())
    assert times[1] / 16_000 == pytest.approx(0.3125 * math.exp(-0.3125), rel=0.1)


@pytest.mark.parametrize("mean", [0.0, 0.3, 8.0])
def test_steps_are_the_cumulative_distribution(spark, mean):
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(mean)).alias("s")).first()["s"]
    total = 0.0
    for k, step in enumerate(steps):
        total += math.exp(-mean) * mean ** k / math.factorial(k)
        assert step == pytest.approx(total)


def test_exponent_lifts_small_sources(make_docs):
    docs = make_docs([(i, "word " * 20, "big") for i in range(900)] + [(i, "word " * 20, None) for i in range(900, 1000)])
    rates = {r["source"]: r for r in mixing.source_rates(docs, exponent=0.5).collect()}
    assert rates[None]["weight"] == pytest.approx(0.25) and rates[None]["rate"] == pytest.approx(2.5)
    assert rates["big"]["rate"] == pytest.approx(0.75 / 0.9)


def test_odd_rows(make_docs):
    assert mixing.mix_sources(make_docs([])).count() == 0
    docs = make_docs([(None, None, None), (1, "", "a"), (2, "x" * 200_000, "b"), (2, "x" * 200_000, "b")])
    docs = docs.withColumns({"size": F.lit(0), "rate": F.lit(0), "weight": F.lit("w")})
    got = mixing.mix_sources(docs, epochs=30)
    assert got.columns == docs.columns
    rows = got.collect()
    assert {r["doc_id"] for r in rows} == {2} and len(rows) % 2 == 0 and len(rows) > 10
    assert got.collect() == rows
