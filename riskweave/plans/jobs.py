"""Ready-to-run jobs, one per published query, each taking ``(spark, root)``.

``root`` is the folder (or object-store prefix) holding one Parquet dataset
per table.  Every job reads the tables through their declared schemas and
returns a DataFrame; jobs that store a model, list snapshot or stream output
write below the session's ``spark.checkpoint.dir``.  Parameters default to
:class:`riskweave.config.RiskParams`; pass ``params`` to change them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.catalog import FEATURE_NAMES
from riskweave.config import RiskParams
from riskweave.functions.columns import device_fingerprint, ipv4_of, ipv6_of, lookup_fingerprint
from riskweave.operators import features as feats
from riskweave.operators import graph, lists, rings
from riskweave.operators.explain import DEVIATION_TYPE, fraud_type_ranking as rank_types, top_deviations as top_devs
from riskweave.operators.scoring import FeatureStats, rounded
from riskweave.operators.scoring import zscore_component as zscore_expr
from riskweave.operators.stats import population_stats as stats_of
from riskweave.plans import reports, scoring, training
from riskweave.plans.partials import OverlappingWindows
from riskweave.plans.sightings import add_sightings, sightings
from riskweave.plans.model_store import (
    MODEL_FORMAT, FeatureMismatch, ModelNotFound, StoredModel, has_version, load_model, save_model,
)
from riskweave.session import checkpointed, new_attempt, work_dir, write_once
from riskweave.sources import scans
from riskweave.sources.tables import LogTables, read_log_tables as count_tables

P = RiskParams()


def _tables(spark: SparkSession, root: str) -> LogTables:
    return LogTables.from_dir(spark, root)


def _digest(root: str, params: RiskParams) -> str:
    key = (f"{MODEL_FORMAT}|{root}|{params.as_of}|{params.platforms}|{params.train_days}|{params.n_trees}|"
           f"{params.max_samples}|{params.seed}|{params.contamination}")
    return hashlib.sha1(key.encode()).hexdigest()[:12]


def model_store(spark: SparkSession, root: str, params: RiskParams = P) -> str:
    """The model store used by these jobs for a dataset: under the checkpoint folder."""
    return work_dir(spark, f"riskweave/models/{_digest(root, RiskParams())}")


def _version(root: str, params: RiskParams) -> str:
    return f"asof-{params.as_of:%Y%m%d_%H%M%S}-{_digest(root, params)}"


def stored_model(spark: SparkSession, root: str, params: RiskParams = P) -> StoredModel:
    """The model that :func:`train_model` stored for ``params``; raises :class:`ModelNotFound` without one."""
    return load_model(spark, model_store(spark, root, params), _version(root, params))


def train_if_missing(spark: SparkSession, root: str, params: RiskParams = P) -> None:
    """Run :func:`train_model` unless its model is stored already."""
    if not has_version(spark, model_store(spark, root, params), _version(root, params)):
        train_model(spark, root, params)


def _training_stats(tables: LogTables, params: RiskParams) -> FeatureStats:
    matrix = checkpointed(training.training_matrix(tables, params))
    return FeatureStats.from_frame(stats_of(matrix))


def _score_matrix(tables: LogTables, params: RiskParams) -> DataFrame:
    return scoring.scoring_matrix(tables, params)


# ------------------------------------------------------------------ sources and scans

def read_log_tables(spark, root, params: RiskParams = P) -> DataFrame:
    """Row count of every input table, read through its declared schema (a missing or mistyped column fails)."""
    return count_tables(_tables(spark, root))


def activation_scan(spark, root, params: RiskParams = P) -> DataFrame:
    """Device activations of the training window, normalised (split IP, fingerprint)."""
    return scans.activation_scan(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def registration_scan(spark, root, params: RiskParams = P) -> DataFrame:
    """Registrations of the training window, normalised; null uids dropped."""
    return scans.registration_scan(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def login_scan(spark, root, params: RiskParams = P) -> DataFrame:
    """Logins of the training window, normalised; null uids dropped."""
    return scans.login_scan(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def role_creation_scan(spark, root, params: RiskParams = P) -> DataFrame:
    """Role creations (action 2) of the training window."""
    return scans.role_creation_scan(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def activity_scan(spark, root, params: RiskParams = P) -> DataFrame:
    """Activity events (action 4) of the training window."""
    return scans.activity_scan(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def order_scan(spark, root, params: RiskParams = P) -> DataFrame:
    """Orders placed (status 11, not test) of the training window, null amounts as 0."""
    return scans.order_scan(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def success_payment_scan(spark, root, params: RiskParams = P) -> DataFrame:
    """Successful payments (status 1, not test) of the training window, null amounts as 0."""
    return scans.success_payment_scan(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def ip_split(spark, root, params: RiskParams = P) -> DataFrame:
    """Each distinct non-null raw IP of the logins with its IPv4 and IPv6 parts."""
    ips = _tables(spark, root).login.where(F.col("ip").isNotNull()).select("ip").distinct()
    return ips.select("ip", ipv4_of("ip").alias("ipv4"), ipv6_of("ip").alias("ipv6"))


# ------------------------------------------------------------------ features

def device_features(spark, root, params: RiskParams = P) -> DataFrame:
    """Device and network diversity per account over registrations and logins."""
    return feats.device_features(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def behaviour_features(spark, root, params: RiskParams = P) -> DataFrame:
    """Registration-to-login time, login rate, hour entropy, roles, servers and night share per account."""
    return feats.behaviour_features(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def order_payment_features(spark, root, params: RiskParams = P) -> DataFrame:
    """Features of orders placed per account: daily amount, mean, daily count, time from registration, per activity."""
    return feats.order_payment_features(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def success_payment_features(spark, root, params: RiskParams = P) -> DataFrame:
    """The order features computed on successful payments."""
    return feats.success_payment_features(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def account_payment_totals(spark, root, params: RiskParams = P) -> DataFrame:
    """Order and successful-payment totals and counts per account."""
    return feats.account_payment_totals(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def cross_account_features(spark, root, params: RiskParams = P) -> DataFrame:
    """Most accounts on any one of an account's devices and IPv4 addresses."""
    return graph.cross_account_features(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def feature_matrix(spark, root, params: RiskParams = P) -> DataFrame:
    """The 25-feature matrix of the training window, missing groups as 0."""
    return feats.feature_matrix(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def training_matrix(spark, root, params: RiskParams = P) -> DataFrame:
    """The training-window matrix without allow-listed accounts, as the model trains on it."""
    return training.training_matrix(_tables(spark, root), params)


# ------------------------------------------------------------------ account graph

def uid_device_edges(spark, root, params: RiskParams = P) -> DataFrame:
    """Distinct account-device pairs of the lookup window, every platform."""
    return graph.uid_device_edges(_tables(spark, root), params.as_of, params.lookup_days)


def uid_ip_edges(spark, root, params: RiskParams = P) -> DataFrame:
    """Distinct account-IPv4 pairs of the lookup window, every platform, empty and null addresses included."""
    return graph.uid_ip_edges(_tables(spark, root), params.as_of, params.lookup_days)


def accounts_per_device(spark, root, params: RiskParams = P) -> DataFrame:
    """Distinct accounts per device fingerprint in the lookup window."""
    return graph.accounts_per_device(_tables(spark, root), params.as_of, params.lookup_days, params.platforms)


def accounts_per_ip(spark, root, params: RiskParams = P) -> DataFrame:
    """Distinct accounts per non-empty IPv4 in the lookup window."""
    return graph.accounts_per_ip(_tables(spark, root), params.as_of, params.lookup_days, params.platforms)


def approx_accounts_per_device(spark, root, params: RiskParams = P) -> DataFrame:
    """HyperLogLog estimate of accounts per device, for windows too large for exact counts."""
    return graph.approx_accounts_per_device(_tables(spark, root), params.as_of, params.lookup_days,
                                            params.platforms)


def approx_accounts_per_ip(spark, root, params: RiskParams = P) -> DataFrame:
    """HyperLogLog estimate of accounts per IPv4 address."""
    return graph.approx_accounts_per_ip(_tables(spark, root), params.as_of, params.lookup_days, params.platforms)


def shared_device_ranking(spark, root, params: RiskParams = P) -> DataFrame:
    """The 100 accounts sharing a device with the most accounts."""
    cross = graph.cross_account_features(_tables(spark, root), params.as_of, params.lookup_days, params.platforms)
    return graph.shared_device_ranking(cross, 100)


def busiest_devices(spark, root, params: RiskParams = P) -> DataFrame:
    """The 50 devices with the most accounts, with their list flags."""
    t = _tables(spark, root)
    counts = graph.accounts_per_device(t, params.as_of, params.lookup_days, params.platforms)
    keys = lists.refresh_lists(t.blocklist).where(F.col("type") == "device")
    return graph.busiest_keys(counts, "device_fp", keys, 50)


def busiest_ips(spark, root, params: RiskParams = P) -> DataFrame:
    """The 50 IPv4 addresses with the most accounts, with their list flags."""
    t = _tables(spark, root)
    counts = graph.accounts_per_ip(t, params.as_of, params.lookup_days, params.platforms)
    keys = lists.refresh_lists(t.blocklist).where(F.col("type") == "ip")
    return graph.busiest_keys(counts, "ipv4", keys, 50)


# ------------------------------------------------------------------ lists

def refresh_lists(spark, root, params: RiskParams = P) -> DataFrame:
    """Distinct usable allow/deny keys per entry type and list type, re-read on every run."""
    return lists.refresh_lists(_tables(spark, root).blocklist)


def list_entry_keys(spark, root, params: RiskParams = P) -> DataFrame:
    """Every list row with its lookup key and whether it can be used."""
    return lists.list_entry_keys(_tables(spark, root).blocklist)


def _log_accounts(t: LogTables) -> DataFrame:
    reg = t.registration.select("uid")
    log = t.login.select("uid")
    return reg.unionByName(log).where(F.col("uid").isNotNull()).distinct()


def account_list_flags(spark, root, params: RiskParams = P) -> DataFrame:
    """Allow and deny flags of every account in the registration and login logs."""
    t = _tables(spark, root)
    return lists.with_flags(_log_accounts(t), "uid", lists.refresh_lists(t.blocklist), "uid")


def device_list_flags(spark, root, params: RiskParams = P) -> DataFrame:
    """Allow and deny flags of every device fingerprint in the logs."""
    t = _tables(spark, root)
    fps = t.registration.select(device_fingerprint().alias("device_fp")).unionByName(
        t.login.select(device_fingerprint().alias("device_fp"))).distinct()
    return lists.with_flags(fps, "device_fp", lists.refresh_lists(t.blocklist), "device")


def ip_list_flags(spark, root, params: RiskParams = P) -> DataFrame:
    """Allow and deny flags of every IPv4 address in the logs."""
    t = _tables(spark, root)
    ips = t.registration.select(ipv4_of("ip").alias("ipv4")).unionByName(
        t.login.select(ipv4_of("ip").alias("ipv4")))
    ips = ips.where(F.col("ipv4").isNotNull() & (F.col("ipv4") != "")).distinct()
    return lists.with_flags(ips, "ipv4", lists.refresh_lists(t.blocklist), "ip")


def split_by_lists(spark, root, params: RiskParams = P) -> DataFrame:
    """Every account as denied, allowed or normal; deny wins."""
    t = _tables(spark, root)
    return lists.split_by_lists(_log_accounts(t), lists.refresh_lists(t.blocklist))


def listed_account_responses(spark, root, params: RiskParams = P) -> DataFrame:
    """Fixed score rows for listed accounts, needing no logs."""
    return lists.listed_account_responses(lists.refresh_lists(_tables(spark, root).blocklist), DEVIATION_TYPE)


def sorted_list_keys(spark, root, params: RiskParams = P) -> DataFrame:
    """Keys of each list in code-point order with their position."""
    return lists.sorted_list_keys(lists.refresh_lists(_tables(spark, root).blocklist))


def blocklist_entries(spark, root, params: RiskParams = P) -> DataFrame:
    """List rows with key, platform and parsed payload, and the total."""
    return lists.blocklist_entries(_tables(spark, root).blocklist)


def list_conflicts(spark, root, params: RiskParams = P) -> DataFrame:
    """Keys on both lists of one type; deny is the outcome."""
    return lists.list_conflicts(lists.refresh_lists(_tables(spark, root).blocklist))


def write_list_snapshot(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a list table as a new snapshot folder and read it back.

    Each edit writes a fresh folder; earlier snapshots are never touched, so
    readers of the previous one are unaffected until they switch (a snapshot
    is complete once its ``_SUCCESS`` marker exists).
    """
    path = write_once(df, f"{root.rstrip('/')}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------------ statistics and model

def population_stats(spark, root, params: RiskParams = P) -> DataFrame:
    """Mean, exact median and sample std of each feature over the training matrix."""
    matrix = checkpointed(training.training_matrix(_tables(spark, root), params))
    return stats_of(matrix).drop("n")


def approx_population_stats(spark, root, params: RiskParams = P) -> DataFrame:
    """Population statistics with an approximate median, for very large populations."""
    matrix = checkpointed(training.training_matrix(_tables(spark, root), params))
    return stats_of(matrix, exact_median=False).drop("n")


def zscore_component(spark, root, params: RiskParams = P) -> DataFrame:
    """Weighted z-score part of the risk score for every account of the scoring window."""
    t = _tables(spark, root)
    stats = _training_stats(t, params)
    return _score_matrix(t, params).select("uid", rounded(zscore_expr(stats, params.top_n)).alias("zscore_component"))


def _deviation_rows(spark, root, params):
    t = _tables(spark, root)
    return _score_matrix(t, params), _training_stats(t, params)


def feature_deviations(spark, root, params: RiskParams = P) -> DataFrame:
    """Every feature's deviation from the training population, one row per account and feature."""
    from riskweave.operators.explain import feature_deviations_long
    matrix, stats = _deviation_rows(spark, root, params)
    return feature_deviations_long(matrix, stats)


def top_deviations(spark, root, params: RiskParams = P) -> DataFrame:
    """The five most deviating features of each account in the scoring window."""
    matrix, stats = _deviation_rows(spark, root, params)
    return matrix.select("uid", top_devs(stats, params.top_n).alias("top_anomalous_features"))


def score_explanations_long(spark, root, params: RiskParams = P) -> DataFrame:
    """The top deviations of every scored account that is on no uid list, one row per account and rank."""
    matrix, stats = _deviation_rows(spark, root, params)
    listed = lists.refresh_lists(_tables(spark, root).blocklist).where("type = 'uid'").select(F.col("key").alias("uid"))
    ranked = matrix.join(listed, "uid", "left_anti").select("uid", F.posexplode(top_devs(stats, params.top_n)).alias("at", "d"))
    return ranked.select("uid", (F.col("at") + 1).alias("rank"), "d.*").withColumn(
        "suspected_fraud_types", F.array_join("suspected_fraud_types", ","))


def fraud_type_ranking(spark, root, params: RiskParams = P) -> DataFrame:
    """Suspected fraud types of each account, ranked by how often its top deviations suggest them."""
    matrix, stats = _deviation_rows(spark, root, params)
    return matrix.select("uid", rank_types(top_devs(stats, params.top_n)).alias("primary_risk_types"))


def train_model(spark, root, params: RiskParams = P) -> DataFrame:
    """Fit the model on the training window and store it for the scoring jobs; returns its statistics."""
    return training.train_model(_tables(spark, root), model_store(spark, root, params), params, version=_version(root, params))


def train_nights(spark, root, nights: Sequence[datetime], params: RiskParams = P) -> None:
    """The models of :func:`train_model` for several times, unless they are stored; the logs are read once for all."""
    store, t = model_store(spark, root, params), _tables(spark, root)
    runs = [params.with_(as_of=night) for night in nights]
    missing = [p for p in runs if not has_version(spark, store, _version(root, p))]
    if missing:
        windows = OverlappingWindows(t, [(p.as_of, p.train_days) for p in missing], params.platforms)
    for p in missing:
        training.train_model(t, store, p, version=_version(root, p), features=windows.matrix(p.as_of, p.train_days))


def incremental_train(spark, root, params: RiskParams = P, store: str | None = None) -> DataFrame:
    """Refit on the logs since the store's latest model; a new store (the default) means 30 days.

    Without ``store`` each call starts a fresh store, so the result does not
    depend on earlier runs; pass the production store to refit incrementally.
    """
    store = store or new_attempt(model_store(spark, root, params) + "-incremental")
    return training.incremental_train(_tables(spark, root), store, params)


def nightly_retrain(spark, root, params: RiskParams = P) -> DataFrame:
    """The scheduled refit for ``as_of``: one version per run time, nothing written on an empty window."""
    return training.nightly_retrain(_tables(spark, root), model_store(spark, root, params) + "-nightly", params)


def fit_isolation_forest(spark, root, params: RiskParams = P) -> DataFrame:
    """The fitted forest's node table, one row per node."""
    model = stored_model(spark, root, params)
    return spark.createDataFrame(model.nodes).select(
        "tree_id", "node_id", "feature", "threshold", "size", "depth", "path_length")


def contamination_offset(spark, root, params: RiskParams = P) -> DataFrame:
    """The stored model's training-score threshold below which the contamination share of accounts falls."""
    m = stored_model(spark, root, params).manifest
    return spark.createDataFrame(
        [(m["version"], float(m["contamination"]), float(m["offset"]), float(m["score_min"]),
          float(m["score_max"]), int(m["sample_count"]))],
        "version string, contamination double, offset double, score_min double, score_max double, "
        "sample_count bigint")


def isolation_scores(spark, root, params: RiskParams = P) -> DataFrame:
    """Calibrated forest score in [0, 1] for every account of the scoring window."""
    model = stored_model(spark, root, params)
    return scoring.isolation_scores(_score_matrix(_tables(spark, root), params), model).select("uid", "if_score")


def predict_accounts(spark, root, params: RiskParams = P) -> DataFrame:
    """Forest score, z-score component, blended risk score and label for the scoring window."""
    model = stored_model(spark, root, params)
    return scoring.predict_accounts(_score_matrix(_tables(spark, root), params), model, params)


def model_store_roundtrip(spark, root, params: RiskParams = P) -> DataFrame:
    """Save the fitted model as a new version, load it back and check what must hold."""
    model = stored_model(spark, root, params)
    store = model_store(spark, root, params) + "-roundtrip"
    version = f"roundtrip-{params.as_of:%Y%m%d_%H%M%S}"
    s = model.stats
    stats = spark.createDataFrame(
        [(n, i + 1, m, md, sd, int(model.manifest["sample_count"]))
         for i, (n, m, md, sd) in enumerate(zip(s.names, s.means, s.medians, s.stds))],
        "feature string, ordinal int, mean double, median double, std double, n bigint")
    manifest = {k: v for k, v in model.manifest.items() if k != "version"}
    save_model(spark, store, version, spark.createDataFrame(model.nodes), stats, manifest)
    latest = load_model(spark, store)
    named = load_model(spark, store, version)
    checks = [
        ("latest is the saved version", latest.version == version),
        ("statistics survive", latest.stats == model.stats),
        ("forest survives", latest.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
         .equals(model.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True))),
        ("named version loads", named.version == version),
    ]
    try:
        load_model(spark, store, version, features=list(reversed(FEATURE_NAMES)))
        refused = False
    except FeatureMismatch:
        refused = True
    checks.append(("other feature list refused", refused))
    try:
        load_model(spark, store, "no-such-version")
        missing = False
    except ModelNotFound:
        missing = True
    checks.append(("missing version refused", missing))
    matrix = checkpointed(_score_matrix(_tables(spark, root), params))
    before = scoring.predict_accounts(matrix, model, params).select("uid", F.col("risk_score").alias("a"))
    after = scoring.predict_accounts(matrix, latest, params).select("uid", F.col("risk_score").alias("b"))
    diff = before.join(after, "uid", "full").where(~F.col("a").eqNullSafe(F.col("b"))).count()
    checks.append(("scores identical after reload", diff == 0))
    return spark.createDataFrame([(c, bool(ok)) for c, ok in checks], "check string, passed boolean")


# ------------------------------------------------------------------ scoring runs and reports

def score_accounts(spark, root, params: RiskParams = P) -> DataFrame:
    """Scores, list overrides and explanations for the scoring window plus every listed uid."""
    model = stored_model(spark, root, params)
    return scoring.score_accounts(_tables(spark, root), model, params)


def trace_accounts(spark, root, params: RiskParams = P) -> DataFrame:
    """Model scores and explanations without list overrides, with both list flags."""
    model = stored_model(spark, root, params)
    return scoring.trace_accounts(_tables(spark, root), model, params)


def risk_summary_text(spark, root, params: RiskParams = P) -> DataFrame:
    """The readable summary of every traced account."""
    return trace_accounts(spark, root, params).select("uid", "risk_label", "summary")


def batch_risk_summary(spark, root, params: RiskParams = P) -> DataFrame:
    """Account count in total and by label for one scoring run."""
    return scoring.batch_risk_summary(score_accounts(spark, root, params))


def device_risk_rollup(spark, root, params: RiskParams = P) -> DataFrame:
    """Per device seen in the lookup window: its accounts and their current labels, unless listed."""
    model = stored_model(spark, root, params)
    return scoring.device_risk_rollup(_tables(spark, root), model, params)


def ip_risk_rollup(spark, root, params: RiskParams = P) -> DataFrame:
    """Per IPv4 address seen in the lookup window: its accounts and their current labels, unless listed."""
    model = stored_model(spark, root, params)
    return scoring.ip_risk_rollup(_tables(spark, root), model, params)


def cohort_risk_summary(spark, root, params: RiskParams = P) -> DataFrame:
    """Label counts of the scoring run by each account's first registration day."""
    return scoring.cohort_risk_summary(_tables(spark, root), score_accounts(spark, root, params))


def feature_drift_report(spark, root, params: RiskParams = P) -> DataFrame:
    """Training-window statistics beside scoring-window statistics, per feature."""
    return scoring.feature_drift_report(_tables(spark, root), params)


def daily_risk_backfill(spark, root, params: RiskParams = P, days: int = 3) -> DataFrame:
    """Daily scores over the last ``days`` days, each day with its own refit."""
    first = params.as_of - timedelta(days=days - 1)
    store = work_dir(spark, f"riskweave/backfill/{_digest(root, params)}")
    return scoring.daily_risk_backfill(_tables(spark, root), store, first, params.as_of, params)


# ------------------------------------------------------------------ streaming

def _stream_dirs(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    base = work_dir(spark, f"riskweave/streams/{_digest(root, RiskParams())}/{name}")
    return f"{base}/table", f"{base}/checkpoint"


def streaming_log_ingest(spark, root, params: RiskParams = P) -> DataFrame:
    """Stream arriving login files into a table partitioned by event date, exactly once."""
    from riskweave.streaming import jobs as stream
    target, ckpt = _stream_dirs(spark, root, "login_ingest")
    return stream.ingest_logins(spark, f"{root}/login_log.parquet", target, ckpt)


def streaming_device_account_counts(spark, root, params: RiskParams = P) -> DataFrame:
    """Running distinct accounts per device over every login streamed in."""
    from riskweave.streaming import jobs as stream
    target, ckpt = _stream_dirs(spark, root, "device_accounts")
    return stream.device_account_counts(spark, f"{root}/login_log.parquet", target, ckpt)


def streaming_payment_totals(spark, root, params: RiskParams = P) -> DataFrame:
    """Running order and payment totals per account over every payment streamed in."""
    from riskweave.streaming import jobs as stream
    target, ckpt = _stream_dirs(spark, root, "payment_totals")
    return stream.payment_totals(spark, f"{root}/payment_log.parquet", target, ckpt)


def streaming_list_refresh(spark, root, params: RiskParams = P) -> DataFrame:
    """Allow/deny keys kept current as list rows stream in."""
    from riskweave.streaming import jobs as stream
    target, ckpt = _stream_dirs(spark, root, "list_keys")
    return stream.list_keys(spark, f"{root}/blocklist.parquet", target, ckpt)


def streaming_account_scoring(spark, root, params: RiskParams = P) -> DataFrame:
    """Rescore, per micro-batch of logins, the accounts it touches: stored model, lists, explanations."""
    from riskweave.streaming import jobs as stream
    model = stored_model(spark, root, params)

    def score(cohort: DataFrame) -> DataFrame:
        return scoring.score_accounts(_tables(spark, root), model, params, cohort=cohort)

    target, ckpt = _stream_dirs(spark, root, "account_scores")
    return stream.rescore_touched_accounts(spark, f"{root}/login_log.parquet", target, ckpt, score)


def streaming_denied_logins(spark, root, params: RiskParams = P) -> DataFrame:
    """Logins of denied accounts, devices or addresses as they stream in, by the lists of that moment."""
    from riskweave.streaming import jobs as stream
    target, ckpt = _stream_dirs(spark, root, "denied_logins")
    return stream.denied_logins(spark, f"{root}/login_log.parquet", lambda: _tables(spark, root).blocklist, target, ckpt)


# ------------------------------------------------------------------ added reports

def account_sightings(spark, root, params: RiskParams = P) -> DataFrame:
    """Which accounts used each device and address before ``as_of``, from the stored record of all logs."""
    store = new_attempt(work_dir(spark, f"riskweave/sightings/{_digest(root, params)}"))
    add_sightings(_tables(spark, root), store, params.as_of)
    return sightings(spark, store)


def risk_onset(spark, root, params: RiskParams = P, days: int = 30) -> DataFrame:
    """Since when each account has looked risky to today's model, and when it looked worst."""
    store = new_attempt(work_dir(spark, f"riskweave/onset/{_digest(root, params)}"))
    return scoring.risk_onset(_tables(spark, root), stored_model(spark, root, params), store, params, days)


def fraud_exposure(spark, root, params: RiskParams = P) -> DataFrame:
    """Suspected accounts of each kind of fraud, how many are flagged, and what they paid."""
    totals = feats.account_payment_totals(_tables(spark, root), params.as_of, params.train_days, params.platforms)
    return reports.fraud_exposure(trace_accounts(spark, root, params), totals)


def account_handovers(spark, root, params: RiskParams = P) -> DataFrame:
    """Moments after which an account is never used on its earlier devices again."""
    return reports.account_handovers(_tables(spark, root), params.as_of, params.train_days)


def list_entry_usage(spark, root, params: RiskParams = P) -> DataFrame:
    """For every list entry, the accounts, paying accounts and logins it matched lately."""
    return reports.list_entry_usage(_tables(spark, root), params.as_of, params.train_days)


def live_account_features(spark, root, params: RiskParams = P) -> DataFrame:
    """The 2-day features of every account, kept current as the five logs stream in."""
    from riskweave.streaming import jobs as stream
    target, ckpt = _stream_dirs(spark, root, f"live_features/{params.result_key}")
    sources = {name: f"{root}/{name}.parquet" for name in stream.FEATURE_LOGS}
    return stream.live_features(spark, sources, target, ckpt, params.as_of, params.score_days, params.platforms)


def account_rings(spark, root, params: RiskParams = P) -> DataFrame:
    """Rings of accounts linked through shared hardware, and how many of their members are denied."""
    return rings.account_rings(_tables(spark, root), params.as_of, params.train_days)


def registration_bursts(spark, root, params: RiskParams = P) -> DataFrame:
    """Per IPv4 address, the most accounts registered within any 24 hours, and when."""
    return rings.registration_bursts(_tables(spark, root), params.as_of, params.train_days, params.platforms)


def list_backtest(spark, root, params: RiskParams = P) -> DataFrame:
    """Whether denied accounts score higher than others, with the lists not applied to the scores."""
    keys = lists.refresh_lists(_tables(spark, root).blocklist)
    return reports.list_backtest(trace_accounts(spark, root, params), keys)


def retrain_score_shift(spark, root, params: RiskParams = P) -> DataFrame:
    """Scores of the same accounts by yesterday's model and today's."""
    old = stored_model(spark, root, params.with_(as_of=params.as_of - timedelta(days=1)))
    return reports.score_shift(_score_matrix(_tables(spark, root), params), old, stored_model(spark, root, params), params)


def activation_risk_screen(spark, root, params: RiskParams = P) -> DataFrame:
    """List flags, linked accounts and their labels for every device and address that activated the game."""
    t, model = _tables(spark, root), stored_model(spark, root, params)
    devices = t.activation.select(lookup_fingerprint().alias("device_fp")).distinct()
    addresses = t.activation.select(ipv4_of("ip").alias("ipv4")).where("ipv4 <> ''").distinct()
    return scoring.risk_screen(t, model, devices, addresses, params)


def account_key_edges(spark, root, params: RiskParams = P) -> DataFrame:
    """The de-duplicated (uid, kind, key, on_platform) table behind distinct counts and the account graph."""
    return graph.key_edges(_tables(spark, root), params.as_of, params.train_days, params.platforms,
                           attributes=True, roles=True)

