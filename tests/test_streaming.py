"""Streaming jobs: results equal the batch answer, restarts do not double count, and changed tables are seen."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from riskweave.config import RiskParams
from riskweave.functions.columns import device_fingerprint, ipv4_of
from riskweave.operators.features import account_payment_totals, feature_matrix
from riskweave.operators.lists import refresh_lists
from riskweave.plans import scoring, training
from riskweave.plans.model_store import load_model
from riskweave.sources.tables import LogTables
from riskweave.streaming import jobs as stream


def _split_files(spark, data_dir, scratch, table, parts=3):
    """Copy a table into several files in a new folder, as files would arrive."""
    src = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
    folder = f"{scratch}/{table}"
    src.repartition(parts).write.parquet(folder)
    return folder


def test_device_counts_survive_restart(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(stream, "MERGE_EVERY", 2)
    folder = _split_files(spark, data_dir, scratch, "login_log")
    run = lambda: stream.device_account_counts(spark, folder, f"{scratch}/counts", f"{scratch}/ck", max_files=1)
    out = {r["device_fp"]: r["account_count"] for r in run().collect()}
    spark.read.parquet(f"{data_dir}/sf0.001/login_log.parquet").limit(50).withColumn(
        "uid", F.concat(F.lit("new"), "uid")).write.mode("append").parquet(folder)
    again = {r["device_fp"]: r["account_count"] for r in run().collect()}
    logins = spark.read.parquet(folder).where(F.col("uid").isNotNull())
    pairs = logins.select(device_fingerprint().alias("device_fp"), "uid").distinct()
    count = lambda df: {r["device_fp"]: r["count"] for r in df.groupBy("device_fp").count().collect()}
    assert again == count(pairs)
    assert out == count(pairs.where("uid NOT LIKE 'new%'"))


def test_payment_totals_match_batch_after_restart(spark, data_dir, scratch):
    folder = _split_files(spark, data_dir, scratch, "payment_log")
    for _ in range(2):
        got = stream.payment_totals(spark, folder, f"{scratch}/totals", f"{scratch}/ck", max_files=1)
    want = account_payment_totals(LogTables.from_dir(spark, f"{data_dir}/sf0.001"), None, None)
    rounded = lambda df: sorted((r["uid"], round(r["total_payment"], 2), r["payment_count"], round(r["success_total_payment"], 2),
                                 r["success_payment_count"]) for r in df.collect())
    assert rounded(got) == rounded(want)


def test_ingest_exactly_once(spark, data_dir, scratch):
    folder = _split_files(spark, data_dir, scratch, "login_log")
    n = spark.read.parquet(folder).count()
    first = stream.ingest_logins(spark, folder, f"{scratch}/t", f"{scratch}/ck2").count()
    second = stream.ingest_logins(spark, folder, f"{scratch}/t", f"{scratch}/ck2").count()
    assert first == second == n


def test_list_keys_match_batch(spark, data_dir, scratch):
    got = stream.list_keys(spark, f"{data_dir}/sf0.001/blocklist.parquet", f"{scratch}/k", f"{scratch}/ck3")
    want = refresh_lists(LogTables.from_dir(spark, f"{data_dir}/sf0.001").blocklist)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_denied_logins_follow_the_lists(spark, data_dir, scratch):
    folder = _split_files(spark, data_dir, scratch, "login_log", parts=2)
    listed = spark.read.parquet(f"{data_dir}/sf0.001/blocklist.parquet")
    current = [listed]
    run = lambda: stream.denied_logins(spark, folder, lambda: current[0], f"{scratch}/denied", f"{scratch}/ck", max_files=1)
    got = Counter(map(tuple, run().collect()))

    keys = {kind: {r["key"] for r in refresh_lists(listed).where(f"type = '{kind}' AND list_type = 'blacklist'").collect()}
            for kind in ("uid", "device", "ip")}
    logins = spark.read.parquet(folder).select("uid", "login_time", device_fingerprint().alias("d"), ipv4_of("ip").alias("i"))
    flagged = [(*r, r["uid"] in keys["uid"], r["d"] in keys["device"], r["i"] in keys["ip"]) for r in logins.collect()]
    assert got and got == Counter(r for r in flagged if any(r[4:]))

    current[0] = listed.limit(0)  # with an empty list, later logins are not flagged and earlier ones stay
    logs = spark.read.parquet(f"{data_dir}/sf0.001/login_log.parquet")
    logs.write.mode("append").parquet(folder)
    assert Counter(map(tuple, run().collect())) == got


def test_rescoring_keeps_the_latest_score_per_account(spark, data_dir, scratch):
    folder = _split_files(spark, data_dir, scratch, "login_log", parts=2)
    t = LogTables.from_dir(spark, f"{data_dir}/sf0.001")
    p = RiskParams(n_trees=10)
    training.train_model(t, f"{scratch}/models", p)
    model = load_model(spark, f"{scratch}/models")

    def score(cohort):
        return scoring.score_accounts(t, model, p, cohort=cohort)

    got = stream.rescore_touched_accounts(spark, folder, f"{scratch}/scores", f"{scratch}/ck4", score)
    touched = spark.read.parquet(folder).where(F.col("uid").isNotNull()).select("uid").distinct()
    want = scoring.score_accounts(t, model, p, cohort=touched)
    cols = ["uid", "risk_score", "risk_label", "is_whitelisted", "is_blacklisted"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())


def test_live_features_equal_the_batch_answer(spark, data_dir, scratch, monkeypatch):
    """Files in several micro-batches, a restart with late rows, merges, and a clock that moves on."""
    monkeypatch.setattr(stream, "MERGE_EVERY", 2)
    as_of = datetime(2025, 5, 1)
    sources = {log: _split_files(spark, data_dir, scratch, log, 3 if log == "login_log" else 1) for log in stream.FEATURE_LOGS}
    rounded = lambda df: {r[0]: np.round(np.array(r[1:], float), 6).tolist() for r in df.collect()}

    def live(at):
        return rounded(stream.live_features(spark, sources, f"{scratch}/live", f"{scratch}/ck", at, max_files=1))

    def batch(at):
        frames = {log: spark.read.parquet(path) for log, path in sources.items()}
        return rounded(feature_matrix(LogTables.from_frames(spark, **frames), at, 2))

    assert live(as_of - timedelta(hours=12)) == batch(as_of - timedelta(hours=12))
    late = spark.read.parquet(sources["login_log"]).where("login_time >= TIMESTAMP_NTZ'2025-04-29 12:00:00'").limit(40)
    late.withColumn("uid", F.lit("late")).write.mode("append").parquet(sources["login_log"])
    found = live(as_of)
    assert "late" in found and found == batch(as_of)


def test_list_changes_in_any_order(spark, scratch):
    """Made-up changes: a removal before its addition, an addition after a removal, and repeats."""
    schema = "type string, list_type string, key string, change int, removes boolean"
    entry = lambda key, change, removes=False, which="blacklist": ("uid", which, key, change, removes)
    batches = [[entry("a", 2, True), entry("b", 1)], [entry("a", 1), entry("b", 2, True), entry("c", 1), entry("c", 1, which="whitelist")],
               [entry("b", 3), entry("c", 5, True), entry("a", 2, True)]]
    want = [{("blacklist", "b", 1)}, {("blacklist", "c", 1), ("whitelist", "c", 1)}, {("blacklist", "b", 3), ("whitelist", "c", 1)}]
    for rows, now in zip(batches, want):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/changes")
        changes = spark.readStream.schema(schema).parquet(f"{scratch}/changes")
        got = stream.current_keys(changes, f"{scratch}/keys", f"{scratch}/ck").collect()
        assert {tuple(r)[1:] for r in got} == now
