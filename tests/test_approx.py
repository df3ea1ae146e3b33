"""Approximate distinct accounts per key stay within the published error bound of the exact counts."""

import pytest

from riskweave.config import RiskParams
from riskweave.operators import graph
from riskweave.sources.tables import LogTables


@pytest.mark.parametrize("exact_fn, approx_fn, key", [
    (graph.accounts_per_device, graph.approx_accounts_per_device, "device_fp"),
    (graph.accounts_per_ip, graph.approx_accounts_per_ip, "ipv4"),
])
def test_error_bound(spark, data_dir, exact_fn, approx_fn, key):
    t = LogTables.from_dir(spark, f"{data_dir}/sf0.01")
    p = RiskParams()
    exact = {r[key]: r["account_count"] for r in exact_fn(t, p.as_of, 30).collect()}
    approx = {r[key]: r["account_count"] for r in approx_fn(t, p.as_of, 30).collect()}
    assert set(exact) == set(approx)
    close = sum(abs(approx[k] - v) <= 0.02 * v + 1 for k, v in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(approx[k] - v) <= 0.1 * v + 2 for k, v in exact.items())
