"""Training, model tables, scoring laws and list overrides on the sf0.001 tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskweave.catalog import FEATURE_NAMES
from riskweave.config import RiskParams
from riskweave.operators.features import feature_matrix
from riskweave.plans import scoring, training
from riskweave.plans.model_store import FeatureMismatch, ModelNotFound, list_versions, load_model
from riskweave.sources.tables import LogTables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return LogTables.from_dir(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def store(scratch_module):
    return f"{scratch_module}/models"


@pytest.fixture(scope="module")
def scratch_module():
    import tempfile
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture(scope="module")
def model(spark, tables, store):
    out = training.train_model(tables, store, RiskParams(n_trees=50))
    assert [r["feature"] for r in out.orderBy("ordinal").collect()] == FEATURE_NAMES
    return load_model(spark, store)


def test_missing_model_is_an_error(spark, scratch_module):
    with pytest.raises(ModelNotFound):
        load_model(spark, f"{scratch_module}/nothing-here")


def test_feature_list_must_match(spark, store, model):
    with pytest.raises(FeatureMismatch):
        load_model(spark, store, model.version, features=FEATURE_NAMES[::-1])


def test_scores_in_range_and_stable_under_partitioning(spark, tables, model):
    p = RiskParams()
    m = feature_matrix(tables, p.as_of, p.score_days)
    a = {r["uid"]: r for r in scoring.predict_accounts(m, model, p).collect()}
    b = {r["uid"]: r for r in scoring.predict_accounts(m.repartition(5), model, p).collect()}
    assert a == b and a
    for r in a.values():
        for c in ("if_score", "zscore_component", "risk_score"):
            assert 0.0 <= r[c] <= 1.0


def test_listed_accounts_are_overridden(spark, tables, model):
    scored = {r["uid"]: r for r in scoring.score_accounts(tables, model).collect()}
    from riskweave.operators.lists import refresh_lists
    keys = refresh_lists(tables.blocklist).where(F.col("type") == "uid").collect()
    deny = {r["key"] for r in keys if r["list_type"] == "blacklist"}
    allow = {r["key"] for r in keys if r["list_type"] == "whitelist"} - deny
    for u in deny:
        assert scored[u]["risk_label"] == "high" and scored[u]["is_blacklisted"] and scored[u]["risk_score"] == 1.0
    for u in allow:
        assert scored[u]["risk_label"] == "low" and scored[u]["is_whitelisted"] and scored[u]["risk_score"] == 0.0
    summary = scoring.batch_risk_summary(scoring.score_accounts(tables, model)).first()
    assert summary["total"] == len(scored) == summary["high_count"] + summary["medium_count"] + summary["low_count"]


def test_rollup_counts_bounded(spark, tables, model):
    r = scoring.device_risk_rollup(tables, model).collect()
    assert r
    for row in r:
        assert row["high_risk_count"] + row["medium_risk_count"] + row["low_risk_count"] <= row["associated_uids"]
        if row["is_blacklisted"] or row["is_whitelisted"]:
            assert row["associated_uids"] == 0


def test_nightly_is_idempotent(spark, tables, scratch_module):
    store = f"{scratch_module}/nightly"
    p = RiskParams(n_trees=20)
    first = training.nightly_retrain(tables, store, p).orderBy("ordinal").collect()
    again = training.nightly_retrain(tables, store, p).orderBy("ordinal").collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again]
    assert list_versions(spark, store).count() == 1


def test_stored_results_belong_to_their_parameters(spark, tables, scratch_module):
    store = f"{scratch_module}/platforms"
    day = RiskParams().as_of
    for platforms in (None, ("ios_cn",)):
        p = RiskParams(n_trees=5, platforms=platforms)
        stats = training.nightly_retrain(tables, store, p).first()
        assert stats["sample_count"] == training.training_matrix(tables, p).count()
        scores = scoring.daily_risk_backfill(tables, store, day, day, p)
        assert scores.count() == scoring.scoring_matrix(tables, p).count()


def test_nightly_skips_empty_window(spark, tables, scratch_module):
    store = f"{scratch_module}/empty"
    out = training.nightly_retrain(tables, store, RiskParams(as_of=datetime(2020, 1, 1)))
    assert out.count() == 0 and list_versions(spark, store).count() == 0


def test_training_needs_two_rows(tables, scratch_module):
    with pytest.raises(ValueError):
        training.train_model(tables, f"{scratch_module}/few", RiskParams(as_of=datetime(2020, 1, 1)))


def test_cohort_matrix_equals_population_restricted(spark, tables):
    p = RiskParams()
    full = feature_matrix(tables, p.as_of, 30)
    some = [r["uid"] for r in full.orderBy("uid").limit(40).collect()][::3]
    cohort = feature_matrix(tables, p.as_of, 30, cohort=some)
    a = sorted(tuple(r) for r in full.where(F.col("uid").isin(some)).collect())
    b = sorted(tuple(r) for r in cohort.collect())
    assert a == b


def test_incremental_window_starts_at_latest_training(spark, tables, scratch_module):
    store = f"{scratch_module}/incremental"
    p = RiskParams(n_trees=10)
    first = training.incremental_train(tables, store, p.with_(as_of=datetime(2025, 4, 25)))
    full = training.training_matrix(tables, p.with_(as_of=datetime(2025, 4, 25))).count()
    assert first.first()["sample_count"] == full
    second = training.incremental_train(tables, store, p)
    since = training.training_matrix(tables, p, start=datetime(2025, 4, 25)).count()
    assert second.first()["sample_count"] == since
    assert list_versions(spark, store).count() == 2


def test_cohort_scoring_equals_restricted_run(spark, tables, model):
    full = {r["uid"]: r for r in scoring.score_accounts(tables, model).collect()}
    some = sorted(full)[::4]
    cohort = spark.createDataFrame([(u,) for u in some] + [("no-such-account",)], "uid string")
    got = {r["uid"]: r for r in scoring.score_accounts(tables, model, cohort=cohort).collect()}
    assert got == {u: full[u] for u in some}


def test_rollup_for_requested_keys(spark, tables, model):
    full = {r["device_fp"]: r for r in scoring.device_risk_rollup(tables, model).collect()}
    some = sorted(full)[:5]
    keys = spark.createDataFrame([(k,) for k in some] + [("unseen-device",)], "device_fp string")
    got = {r["device_fp"]: r for r in scoring.device_risk_rollup(tables, model, keys=keys).collect()}
    assert {k: got[k] for k in some} == {k: full[k] for k in some}
    unseen = got["unseen-device"]
    assert unseen["associated_uids"] == 0 and unseen["high_risk_count"] == 0


def test_nights_trained_together_equal_each_by_itself(spark, data_dir, scratch_module, monkeypatch):
    from riskweave.plans import jobs
    p, nights = RiskParams(n_trees=5), [datetime(2025, 4, 30), datetime(2025, 5, 1)]
    monkeypatch.setattr(jobs, "model_store", lambda *_: f"{scratch_module}/nights")
    jobs.train_nights(spark, f"{data_dir}/sf0.001", nights, p)
    for night in nights:
        found = jobs.stored_model(spark, f"{data_dir}/sf0.001", p.with_(as_of=night))
        alone = training.train_model(jobs.LogTables.from_dir(spark, f"{data_dir}/sf0.001"), f"{scratch_module}/alone", p.with_(as_of=night))
        assert found.stats.means == pytest.approx([r["mean"] for r in alone.orderBy("ordinal").collect()])
