"""Scoring jobs: predictions, explanations, list overrides, roll-ups and reports.

Accounts are scored once per run in one narrow pass (forest on Arrow batches,
then z-scores and explanations as array expressions over the same rows).  The
device and IP roll-ups join the 30-day account-key pairs to those labels and
aggregate by key, for every key at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import checkpointed, latest_complete, write_once

from riskweave.catalog import FEATURE_NAMES
from riskweave.config import RiskParams
from riskweave.operators.explain import (
    DEVIATION_TYPE, SummaryText, feature_deviations_long, fraud_type_ranking, summary, top_deviations,
)
from riskweave.operators.features import feature_matrix
from riskweave.operators.forest import anomaly_scores, calibrated
from riskweave.operators.lists import key_flags, listed_account_responses, refresh_lists, with_flags
from riskweave.operators.scoring import score_columns, zscore_component
from riskweave.operators.stats import population_stats
from riskweave.plans.model_store import StoredModel
from riskweave.plans.partials import DailyAggregates, OverlappingWindows, slot_number
from riskweave.plans.training import training_matrix
from riskweave.sources.scans import device_rows
from riskweave.sources.tables import LogTables

BACKFILLED_TOGETHER = 7  # days whose windows are built from one pass over the logs
PREDICTION_COLUMNS = ["uid", "if_score", "zscore_component", "risk_score", "risk_label"]
RESPONSE_COLUMNS = ["uid", "risk_score", "risk_label", "if_score", "zscore_component", "is_whitelisted",
                    "is_blacklisted", "primary_risk_types", "top_anomalous_features", "summary"]


def scoring_matrix(tables: LogTables, params: RiskParams, exclude: DataFrame | None = None,
                   cohort: DataFrame | None = None) -> DataFrame:
    return feature_matrix(tables, params.as_of, params.score_days, params.platforms, cohort=cohort, exclude=exclude)


def scored(matrix: DataFrame, model: StoredModel, params: RiskParams = RiskParams(),
           explain: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Model outputs per account, and the columns ``keep``; with ``explain`` also the ranked types and top deviations."""
    s = anomaly_scores(matrix, model.nodes, model.psi, keep=[*keep, *FEATURE_NAMES])
    if_score = calibrated(F.col("s"), model.score_min, model.score_max)
    z = zscore_component(model.stats, params.top_n)
    out = s.select("uid", *keep, *FEATURE_NAMES, *score_columns(if_score, z, params))
    if explain:
        top = top_deviations(model.stats, params.top_n)
        out = out.withColumn("top_anomalous_features", top).withColumn(
            "primary_risk_types", fraud_type_ranking(F.col("top_anomalous_features")))
    return out


def predict_accounts(matrix: DataFrame, model: StoredModel, params: RiskParams = RiskParams()) -> DataFrame:
    return scored(matrix, model, params).select(*PREDICTION_COLUMNS)


def isolation_scores(matrix: DataFrame, model: StoredModel) -> DataFrame:
    s = anomaly_scores(matrix, model.nodes, model.psi)
    return s.select("uid", F.bround(calibrated(F.col("s"), model.score_min, model.score_max), 4).alias("if_score"),
                    F.col("s").alias("anomaly"))


def _with_summary(df: DataFrame, text: SummaryText) -> DataFrame:
    return df.withColumn("summary", summary(F.col("uid"), F.col("risk_score"), F.col("risk_label"),
                                            F.col("primary_risk_types"), F.col("top_anomalous_features"), text))


def trace_accounts(tables: LogTables, model: StoredModel, params: RiskParams = RiskParams(),
                   text: SummaryText = SummaryText(), cohort: DataFrame | None = None) -> DataFrame:
    """Model score and explanation of every account in the scoring window (or of a cohort), lists not applied."""
    lists = refresh_lists(tables.blocklist)
    out = scored(scoring_matrix(tables, params, cohort=cohort), model, params, explain=True)
    out = with_flags(out, "uid", lists, "uid")
    return _with_summary(out, text).select(*RESPONSE_COLUMNS)


def score_accounts(tables: LogTables, model: StoredModel, params: RiskParams = RiskParams(),
                   text: SummaryText = SummaryText(), cohort: DataFrame | None = None) -> DataFrame:
    """Scores of the scoring window's accounts plus every uid-list key, lists applied.

    Listed accounts are removed from the scans before features are built and
    get fixed responses (deny wins); the rest are scored and explained.  With
    ``cohort`` (a ``uid`` column, as a batch request) only those accounts are
    scored, listed ones included without logs; cross-account counts still
    cover every account.
    """
    lists = refresh_lists(tables.blocklist)
    listed = key_flags(lists, "uid").select(F.col("key").alias("uid"))
    normal = scored(scoring_matrix(tables, params, exclude=listed, cohort=cohort), model, params, explain=True)
    normal = normal.withColumns({"is_whitelisted": F.lit(False), "is_blacklisted": F.lit(False)})
    fixed = listed_account_responses(lists, DEVIATION_TYPE)
    if cohort is not None:
        fixed = fixed.join(cohort.select("uid").distinct(), "uid", "left_semi")
    fixed = fixed.withColumn("summary", F.lit(""))  # the list decides, so there is nothing to explain
    return _with_summary(normal, text).select(*RESPONSE_COLUMNS).unionByName(fixed.select(*RESPONSE_COLUMNS))


def batch_risk_summary(scores: DataFrame) -> DataFrame:
    label = F.col("risk_label")
    return scores.agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(label == "high").cast("bigint").alias("high_count"),
                      F.count_if(label == "medium").cast("bigint").alias("medium_count"),
                      F.count_if(label == "low").cast("bigint").alias("low_count"))


def _rollup(pairs: DataFrame, key: str, labels: DataFrame, lists: DataFrame, entry_type: str,
            out_key: str, keys: DataFrame | None = None) -> DataFrame:
    """Per key: distinct accounts and their label counts; a listed key gets its flag and zeros.

    With ``keys`` (a one-column DataFrame of requested keys) the result has one
    row per requested key, unseen keys with zero counts.
    """
    if keys is not None:
        requested = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
        pairs = pairs.join(requested, key, "left_semi")
    joined = pairs.join(labels, "uid", "left")
    lab = F.col("risk_label")
    counts = joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("associated_uids"),
        F.count_if(lab == "high").cast("bigint").alias("high_risk_count"),
        F.count_if(lab == "medium").cast("bigint").alias("medium_risk_count"),
        F.count_if(lab == "low").cast("bigint").alias("low_risk_count"))
    if keys is not None:
        counts = requested.join(counts, key, "left").fillna(
            0, ["associated_uids", "high_risk_count", "medium_risk_count", "low_risk_count"])
    flagged = with_flags(counts, key, lists, entry_type)
    deny, allow = F.col("is_blacklisted"), F.col("is_whitelisted")
    listed = deny | allow
    zero = F.lit(0).cast("bigint")
    return flagged.select(
        F.col(key).alias(out_key),
        F.when(deny, F.lit(False)).otherwise(allow).alias("is_whitelisted"),
        deny.alias("is_blacklisted"),
        *[F.when(listed, zero).otherwise(F.col(c)).alias(c)
          for c in ["associated_uids", "high_risk_count", "medium_risk_count", "low_risk_count"]])


def _current_labels(tables: LogTables, model: StoredModel, params: RiskParams, cohort: DataFrame | None = None) -> DataFrame:
    return scored(scoring_matrix(tables, params, cohort=cohort), model, params).select("uid", "risk_label")


def _key_accounts(tables: LogTables, params: RiskParams, key: str) -> DataFrame:
    """Distinct accounts of every device (``device_fp``) or address (``ipv4``) in the lookup window."""
    rows = device_rows(tables, params.as_of, params.lookup_days, params.platforms, columns=[key])
    return rows.where(F.col(key) != "").select(key, "uid").distinct()


def _accounts_to_score(pairs: DataFrame, key: str, keys: DataFrame, lists: DataFrame, entry_type: str) -> DataFrame:
    """Accounts on those requested keys that no list decides."""
    listed = key_flags(lists, entry_type).select(F.col("key").alias(key))
    asked = keys.select(F.col(keys.columns[0]).alias(key)).join(listed, key, "left_anti")
    return pairs.join(asked, key, "left_semi").select("uid").distinct()


def _risk_rollup(tables: LogTables, model: StoredModel, params: RiskParams, key: str, entry_type: str, out_key: str,
                 labels: DataFrame | None, keys: DataFrame | None) -> DataFrame:
    pairs, lists = _key_accounts(tables, params, key), refresh_lists(tables.blocklist)
    if labels is None:
        cohort = None if keys is None else checkpointed(_accounts_to_score(pairs, key, keys, lists, entry_type))
        labels = _current_labels(tables, model, params, cohort)
    return _rollup(pairs, key, labels, lists, entry_type, out_key, keys)


def device_risk_rollup(tables: LogTables, model: StoredModel, params: RiskParams = RiskParams(),
                       labels: DataFrame | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Accounts and current labels per device; with ``keys``, of requested fingerprints, scoring only their accounts."""
    return _risk_rollup(tables, model, params, "device_fp", "device", "device_fp", labels, keys)


def ip_risk_rollup(tables: LogTables, model: StoredModel, params: RiskParams = RiskParams(),
                   labels: DataFrame | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Accounts and current labels per IPv4 address; with ``keys``, of requested addresses, scoring only their accounts."""
    return _risk_rollup(tables, model, params, "ipv4", "ip", "ip", labels, keys)


def risk_screen(tables: LogTables, model: StoredModel, devices: DataFrame, addresses: DataFrame,
                params: RiskParams = RiskParams()) -> DataFrame:
    """One row per requested device and address, as the two roll-ups have it; each account is scored once."""
    lists = refresh_lists(tables.blocklist)
    asked = {"device": ("device_fp", checkpointed(devices)), "ip": ("ipv4", checkpointed(addresses))}
    to_score = [_accounts_to_score(_key_accounts(tables, params, key), key, keys, lists, kind)
                for kind, (key, keys) in asked.items()]
    labels = checkpointed(_current_labels(tables, model, params, checkpointed(to_score[0].union(to_score[1]).distinct())))
    found = [_risk_rollup(tables, model, params, key, kind, "key", labels, keys).select(F.lit(kind).alias("key_type"), "*")
             for kind, (key, keys) in asked.items()]
    return found[0].union(found[1])


def cohort_risk_summary(tables: LogTables, scores: DataFrame) -> DataFrame:
    """Label counts by the date of each account's first registration (any time, any platform)."""
    first = (tables.registration.where(F.col("uid").isNotNull()).groupBy("uid")
             .agg(F.min("game_reg_time").alias("first_reg")))
    joined = scores.select("uid", "risk_label").join(first, "uid", "left")
    lab = F.col("risk_label")
    return joined.groupBy(F.to_date("first_reg").alias("reg_date")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(lab == "high").cast("bigint").alias("high_count"),
        F.count_if(lab == "medium").cast("bigint").alias("medium_count"),
        F.count_if(lab == "low").cast("bigint").alias("low_count"))


def feature_deviations(tables: LogTables, model: StoredModel, params: RiskParams = RiskParams()) -> DataFrame:
    return feature_deviations_long(scoring_matrix(tables, params), model.stats)


def feature_drift_report(tables: LogTables, params: RiskParams = RiskParams()) -> DataFrame:
    """Training-window statistics beside scoring-window statistics, per feature."""
    train = checkpointed(training_matrix(tables, params))
    score = checkpointed(scoring_matrix(tables, params))
    t = population_stats(train)
    s = population_stats(score)
    return (t.select("feature", "ordinal", F.col("mean").alias("train_mean"), F.col("median").alias("train_median"),
                     F.col("std").alias("train_std"))
            .join(s.select("feature", F.col("mean").alias("score_mean"), F.col("median").alias("score_median"),
                           F.col("std").alias("score_std"), F.col("n").alias("score_rows")), "feature")
            .orderBy("ordinal"))


def daily_risk_backfill(tables: LogTables, store: str, first_day: datetime, last_day: datetime,
                        params: RiskParams = RiskParams()) -> DataFrame:
    """Risk scores per day: each day's model fits its own 30 days and scores its own 2 days.

    Days begin at midnight.  The logs are read once for up to
    :data:`BACKFILLED_TOGETHER` days, as their windows mostly cover the same time.
    Each finished day is written once to
    ``<store>/backfill/<parameters>/<day>/<attempt>``;
    a stopped backfill resumes at the first day without a complete attempt.
    """
    from riskweave.plans.model_store import load_model
    from riskweave.plans.training import train_model

    spark = tables.spark
    out_root = f"{store.rstrip('/')}/backfill/{params.result_key}"
    slot_number(first_day, "DAY")  # raises unless it is midnight
    days = [first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)]
    done = {day: latest_complete(spark, f"{out_root}/{day:%Y-%m-%d}") for day in days}
    missing = [day for day in days if done[day] is None]
    for at in range(0, len(missing), BACKFILLED_TOGETHER):
        together = missing[at:at + BACKFILLED_TOGETHER]
        windows = OverlappingWindows(tables, [(day, n) for day in together for n in (params.train_days, params.score_days)],
                                     params.platforms)
        for day in together:
            p = params.with_(as_of=day)
            version = f"backfill-{day:%Y%m%d_%H%M%S}-{params.result_key}"
            try:
                model = load_model(spark, store, version)
            except LookupError:
                train_model(tables, store, p, version=version, features=windows.matrix(day, p.train_days))
                model = load_model(spark, store, version)
            day_scores = scored(windows.matrix(day, p.score_days), model, p).select(*PREDICTION_COLUMNS)
            done[day] = write_once(day_scores.withColumn("day", F.lit(day.date())), f"{out_root}/{day:%Y-%m-%d}")
    schema = "uid string, if_score double, zscore_component double, risk_score double, risk_label string, day date"
    return spark.read.schema(schema).parquet(*done.values()).select("day", *PREDICTION_COLUMNS)


def risk_onset(tables: LogTables, model: StoredModel, store: str, params: RiskParams = RiskParams(), days: int = 30) -> DataFrame:
    """Since when each account has looked risky to ``model``, over the ``days`` daily scorings up to ``as_of``.

    One row per account that was scored: how often, its worst z-score component
    and when it first had it, its highest risk score, and how often and since
    when it was labelled medium or high.  List entries play no part.
    """
    daily = DailyAggregates(tables, f"{store.rstrip('/')}/daily/{params.result_key}", params.platforms)
    matrices = daily.matrices(params.as_of - timedelta(days=days - 1), params.as_of, params.score_days)
    scores = scored(matrices, model, params, keep=["t"])
    flagged = F.col("risk_label") != "low"
    return scores.groupBy("uid").agg(
        F.count("*").alias("times_scored"), F.max("zscore_component").alias("peak_zscore"),
        F.min(F.struct((-F.col("zscore_component")).alias("z"), "t"))["t"].alias("peak_time"),
        F.max("risk_score").alias("max_risk_score"), F.count_if(flagged).alias("times_flagged"),
        F.min(F.when(flagged, F.col("t"))).alias("flagged_since"))
