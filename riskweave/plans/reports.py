"""Reports: how good a model is, how large each kind of fraud is, which accounts changed hands, and what lists hit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.catalog import FRAUD_TYPES
from riskweave.config import RiskParams
from riskweave.functions.columns import ID_FIELDS, device_fingerprint, ipv4_of, strip_ws, window_sql
from riskweave.operators.lists import key_flags, refresh_lists
from riskweave.plans.model_store import StoredModel
from riskweave.plans.scoring import predict_accounts
from riskweave.session import checkpointed
from riskweave.sources.scans import success_payment_scan
from riskweave.sources.tables import LogTables


def score_shift(matrix: DataFrame, old: StoredModel, new: StoredModel, params: RiskParams = RiskParams()) -> DataFrame:
    """Scores of the same accounts by two models, and how far each account's risk score moves."""
    matrix = checkpointed(matrix)
    columns = ["zscore_component", "risk_score", "risk_label"]
    by = lambda model, name: predict_accounts(matrix, model, params).select(
        "uid", *(F.col(c).alias(f"{name}_{c}") for c in columns))
    return by(old, "old").join(by(new, "new"), "uid").select(
        "uid", *(f"{name}_{c}" for c in columns for name in ("old", "new")),
        F.round(F.col("new_risk_score") - F.col("old_risk_score"), 4).alias("score_change"))


def list_backtest(scores: DataFrame, lists: DataFrame) -> DataFrame:
    """Per list status: its accounts, their labels, and how often one outranks an unlisted account.

    ``scores`` are trace rows, without list overrides.  Risk scores have four
    decimals, so accounts are counted per score and the counts are compared.
    """
    denied, allowed = F.col("is_blacklisted"), F.col("is_whitelisted")
    status = F.when(denied, "denied").when(allowed, "allowed").otherwise("unlisted").alias("list_status")
    keys = key_flags(lists, "uid").groupBy(status).agg(F.count("*").alias("list_keys"))
    label = lambda name: F.count_if(F.col("risk_label") == name).alias(f"{name}_count")
    counts = checkpointed(scores.groupBy(status, "risk_score").agg(
        F.count("*").alias("accounts"), *map(label, ("high", "medium", "low"))))

    at = counts.groupBy("risk_score").agg(
        F.coalesce(F.sum(F.when(F.col("list_status") == "unlisted", F.col("accounts"))), F.lit(0)).alias("same"))
    below = F.sum("same").over(Window.orderBy("risk_score")) - F.col("same")  # at most 10,001 scores
    beaten = at.select("risk_score", (below + F.col("same") / 2).alias("beaten"), F.sum("same").over(Window.partitionBy()).alias("unlisted"))
    found = counts.join(beaten, "risk_score").groupBy("list_status").agg(
        F.sum("accounts").alias("accounts"), *(F.sum(f"{n}_count").alias(f"{n}_count") for n in ("high", "medium", "low")),
        (F.sum(F.col("risk_score") * F.col("accounts")) / F.sum("accounts")).alias("mean_risk_score"),
        (F.sum(F.col("beaten") * F.col("accounts")) / F.nullif(F.sum("accounts") * F.max("unlisted"), F.lit(0))).alias("outranks_unlisted"))
    every = scores.sparkSession.createDataFrame([("denied",), ("allowed",), ("unlisted",)], "list_status string")
    none = ["accounts", "high_count", "medium_count", "low_count"]
    list_keys = F.when(F.col("list_status") != "unlisted", F.coalesce("list_keys", F.lit(0)))
    return every.join(keys, "list_status", "left").join(found, "list_status", "left").fillna(0, none).select(
        "list_status", list_keys.alias("list_keys"), *none, "mean_risk_score", "outranks_unlisted")


def fraud_exposure(scores: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per kind of fraud: suspected accounts and what they paid, in all and of those labelled medium or high.

    ``scores`` are trace rows.  An account counts for each of its first three
    suspected types.  ``totals`` has ``uid`` and ``success_total_payment``.
    """
    paid = F.coalesce("success_total_payment", F.lit(0.0))
    flagged = F.col("risk_label") != "low"
    suspected = scores.join(totals.select("uid", "success_total_payment"), "uid", "left").select(
        F.explode(F.slice("primary_risk_types", 1, 3)).alias("fraud_type"), paid.alias("paid"), flagged.alias("flagged"))
    found = suspected.groupBy("fraud_type").agg(
        F.count("*").alias("accounts"), F.sum("paid").alias("paid"), F.count_if("flagged").alias("flagged_accounts"),
        F.sum(F.when(F.col("flagged"), F.col("paid"))).alias("flagged_paid"))
    every = scores.sparkSession.createDataFrame([(t,) for t in FRAUD_TYPES], "fraud_type string")
    return every.join(found, "fraud_type", "left").fillna(0)


def account_handovers(tables: LogTables, as_of: datetime | None, days: float | None = 30) -> DataFrame:
    """Moments from which on none of an account's earlier hardware ids is used again, so that it may have been sold.

    An id is in use from its first to its last row.  No id may be in use across a
    handover, so it is where one id begins and all that began before have ended.
    ``address_kept`` says whether some IPv4 address is used on both sides.  Only
    rows with an account and a hardware id count.
    """
    pick = lambda df, time: df.where(window_sql(time, as_of, days)).where("uid <> ''").select(
        "uid", F.col(time).alias("t"), *(F.nullif(strip_ws(F.col(c)), F.lit("")).alias(c) for c in ID_FIELDS), ipv4_of("ip").alias("ip"))
    rows = pick(tables.registration, "game_reg_time").union(pick(tables.login, "login_time"))
    used = F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("id")) for c in (*ID_FIELDS, "ip")))
    spans = rows.where(F.coalesce(*ID_FIELDS).isNotNull()).select("uid", "t", F.inline(used)).where("id <> ''").groupBy(
        "uid", "kind", "id").agg(F.min("t").alias("since"), F.max("t").alias("until"))
    last = lambda cond: F.max(F.when(cond, F.col("until")))
    begun = spans.groupBy("uid", "since").agg(last(F.col("kind") != "ip").alias("hardware"), last(F.col("kind") == "ip").alias("address"))
    earlier = Window.partitionBy("uid").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    before = begun.select("uid", "since", "hardware", F.max("hardware").over(earlier).alias("seen"), F.max("address").over(earlier).alias("address"))
    return before.where("hardware IS NOT NULL AND seen < since").select(
        "uid", F.col("since").alias("handover_time"), F.col("seen").alias("last_seen_before"),
        F.coalesce(F.col("address") >= F.col("since"), F.lit(False)).alias("address_kept"))


def list_entry_usage(tables: LogTables, as_of: datetime | None, days: float | None = 30) -> DataFrame:
    """For every list key: matching accounts, those of them that paid, matching logins and the latest match.

    Registrations and logins match by account, device fingerprint or IPv4 address;
    rows without an account match by the other two.
    """
    pick = lambda df, time, login: df.where(window_sql(time, as_of, days)).select(
        "uid", F.col(time).alias("t"), F.lit(login).alias("login"), device_fingerprint().alias("device"), ipv4_of("ip").alias("ip"))
    rows = pick(tables.registration, "game_reg_time", 0).union(pick(tables.login, "login_time", 1))
    entries = refresh_lists(tables.blocklist)
    keys = F.array(*(F.struct(F.lit(kind).alias("type"), F.col(c).alias("key")) for kind, c in (("uid", "uid"), ("device", "device"), ("ip", "ip"))))
    matched = rows.select("uid", "t", "login", F.inline(keys)).join(entries.select("type", "key").distinct(), ["type", "key"], "left_semi")
    # By account first, so that a key that matches many rows is spread over its accounts.
    accounts = matched.groupBy("type", "key", "uid").agg(F.sum("login").alias("logins"), F.max("t").alias("last_seen"))
    paying = success_payment_scan(tables, as_of, days).select("uid").distinct().withColumn("paid", F.lit(1))
    found = accounts.join(paying, "uid", "left").groupBy("type", "key").agg(
        F.count("uid").alias("accounts"), F.count("paid").alias("paying_accounts"), F.sum("logins").alias("logins"),
        F.max("last_seen").alias("last_seen"))
    return entries.join(found, ["type", "key"], "left").fillna(0, ["accounts", "paying_accounts", "logins"]).select(
        "type", "list_type", "key", "accounts", "paying_accounts", "logins", "last_seen")
