"""Backtest against the lists, model comparison and requested-key roll-ups."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from riskweave.config import RiskParams
from riskweave.functions.columns import ipv4_of, lookup_fingerprint
from riskweave.plans import reports, scoring, training
from riskweave.plans.model_store import load_model
from riskweave.sources.tables import LogTables

SCORES = "uid string, risk_score double, risk_label string, is_whitelisted boolean, is_blacklisted boolean"


def test_backtest_compares_all_pairs(spark):
    rows = [("a", 0.9, "high", False, True), ("b", 0.5, "medium", True, True), ("c", 0.5, "medium", False, False),
            ("d", 0.1, "low", False, False), ("e", 0.9, "high", False, False)]
    keys = [("uid", "blacklist", "a"), ("uid", "blacklist", "b"), ("uid", "whitelist", "b"), ("uid", "whitelist", "z"),
            ("ip", "blacklist", "1.1.1.1")]
    got = {r["list_status"]: r for r in reports.list_backtest(
        spark.createDataFrame(rows, SCORES), spark.createDataFrame(keys, "type string, list_type string, key string")).collect()}
    share = lambda mine: sum((x > y) + (x == y) / 2 for x, y in product(mine, (0.5, 0.1, 0.9))) / (3 * len(mine))
    assert tuple(got["denied"])[1:6] == (2, 2, 1, 1, 0)
    assert got["denied"]["mean_risk_score"] == pytest.approx(0.7)
    assert got["denied"]["outranks_unlisted"] == pytest.approx(share([0.9, 0.5]))
    assert tuple(got["allowed"])[1:] == (1, 0, 0, 0, 0, None, None)
    assert got["unlisted"]["list_keys"] is None and got["unlisted"]["outranks_unlisted"] == pytest.approx(0.5)


@pytest.fixture(scope="module")
def fitted(spark, data_dir, tmp_path_factory):
    t, p, store = LogTables.from_dir(spark, f"{data_dir}/sf0.001"), RiskParams(n_trees=10), str(tmp_path_factory.mktemp("run-models"))
    training.train_model(t, store, p)
    return t, p, load_model(spark, store)


def test_a_model_does_not_differ_from_itself(fitted):
    t, p, model = fitted
    shift = reports.score_shift(scoring.scoring_matrix(t, p), model, model, p)
    assert shift.count() > 0 and shift.where("score_change <> 0 OR old_risk_label <> new_risk_label").isEmpty()


def test_requested_keys_get_the_rows_of_the_full_rollups(fitted):
    t, p, model = fitted
    devices = t.activation.select(lookup_fingerprint().alias("device_fp")).distinct()
    addresses = t.activation.select(ipv4_of("ip").alias("ipv4")).where("ipv4 <> ''").distinct()
    got = {tuple(r)[:2]: tuple(r)[2:] for r in scoring.risk_screen(t, model, devices, addresses, p).collect()}
    assert len(got) == devices.count() + addresses.count()
    full = {("device", r[0]): tuple(r)[1:] for r in scoring.device_risk_rollup(t, model, p).collect()}
    full |= {("ip", r[0]): tuple(r)[1:] for r in scoring.ip_risk_rollup(t, model, p).collect()}
    seen = got.keys() & full.keys()
    assert seen and all(got[k] == full[k] for k in seen)
    assert all(got[k][2:] == (0, 0, 0, 0) for k in got.keys() - seen)
    few = devices.orderBy("device_fp").limit(5)
    some = scoring.device_risk_rollup(t, model, p, keys=few)
    assert {("device", r[0]): tuple(r)[1:] for r in some.collect()} == {
        k: got[k] for k in got if k[0] == "device" and k[1] in {r[0] for r in few.collect()}}
    assert some.where(F.col("associated_uids") < F.col("high_risk_count")).isEmpty()
