"""Training jobs: training matrix, fit, store; incremental and nightly refits.

The training matrix is checkpointed to the session's checkpoint folder before
fitting, because the fit reads it several times (statistics passes, the trees' samples
draw, calibration); a checkpoint also survives lost executors, unlike a cache.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import checkpointed

from riskweave.catalog import FEATURE_NAMES
from riskweave.config import RiskParams
from riskweave.operators.features import feature_matrix
from riskweave.operators.forest import NODE_SCHEMA, anomaly_scores, fit_trees
from riskweave.operators.lists import refresh_lists
from riskweave.operators.stats import population_stats
from riskweave.plans.model_store import has_version, list_versions, load_model, save_model
from riskweave.sources.tables import LogTables

TRAIN_OUTPUT = ["feature", "ordinal", "mean", "median", "std", "sample_count", "version"]


def allow_listed_uids(tables: LogTables) -> DataFrame:
    lists = refresh_lists(tables.blocklist)
    return lists.where((F.col("type") == "uid") & (F.col("list_type") == "whitelist")).select(
        F.col("key").alias("uid"))


def training_matrix(tables: LogTables, params: RiskParams = RiskParams(), start: datetime | None = None) -> DataFrame:
    """Feature matrix of the training window minus allow-listed accounts.

    Allowed accounts are removed after the features are built, so they still
    count in other accounts' cross-account features; denied accounts stay.
    """
    fm = feature_matrix(tables, params.as_of, params.train_days, params.platforms, start=start)
    return fm.join(allow_listed_uids(tables), "uid", "left_anti")


def fit(matrix: DataFrame, params: RiskParams = RiskParams()):
    """Statistics, node table (pandas, bounded) and calibration of a forest on ``matrix``."""
    spark = matrix.sparkSession
    stats = population_stats(matrix)
    n = int(stats.first()["n"])
    psi = min(params.max_samples, n)
    nodes = fit_trees(matrix, n, params.n_trees, psi, params.seed).toPandas()
    scores = anomaly_scores(matrix, nodes, psi)
    cal = scores.agg(F.min("s").alias("smin"), F.max("s").alias("smax"),
                     F.percentile_approx(-F.col("s"), params.contamination, 10_000).alias("offset")).first()
    manifest = {
        "trained_at": params.as_of, "sample_count": n, "features": FEATURE_NAMES,
        "contamination": params.contamination, "offset": float(cal["offset"]),
        "score_min": float(cal["smin"]), "score_max": float(cal["smax"]), "psi": psi,
        "n_trees": params.n_trees, "seed": params.seed,
    }
    nodes_df = spark.createDataFrame(nodes, NODE_SCHEMA)
    return stats, nodes_df, manifest


def _output(stats: DataFrame, version: str) -> DataFrame:
    return stats.select("feature", "ordinal", "mean", "median", "std",
                        F.col("n").alias("sample_count"), F.lit(version).alias("version"))


def new_version(params: RiskParams, tag: str = "fit") -> str:
    now = datetime.now()
    return f"{params.as_of:%Y%m%d_%H%M%S}-{tag}-{now:%Y%m%d%H%M%S%f}"


def train_model(tables: LogTables, store: str, params: RiskParams = RiskParams(),
                start: datetime | None = None, version: str | None = None, features: DataFrame | None = None) -> DataFrame:
    """Fit on the training window, store a new version, return its statistics.

    ``features`` is the window's feature matrix, if it is known already.
    Fewer than two training rows raise before anything is written.
    """
    matrix = training_matrix(tables, params, start) if features is None else features.join(allow_listed_uids(tables), "uid", "left_anti")
    matrix = checkpointed(matrix)
    stats, nodes, manifest = fit(matrix, params)
    version = version or new_version(params)
    window_start = start or (params.as_of - timedelta(days=params.train_days))
    save_model(tables.spark, store, version, nodes, stats,
               {**manifest, "created_at": datetime.now(), "window_start": window_start})
    return _output(stats, version)


def incremental_train(tables: LogTables, store: str, params: RiskParams = RiskParams(),
                      full_retrain: bool = False) -> DataFrame:
    """Refit from scratch on ``[trained_at of the latest version, as_of)``, or 30 days."""
    start = None
    if not full_retrain:
        latest = list_versions(tables.spark, store).limit(1).collect()
        if latest:
            start = latest[0]["trained_at"]
    return train_model(tables, store, params, start=start)


def nightly_retrain(tables: LogTables, store: str, params: RiskParams = RiskParams()) -> DataFrame:
    """Rolling refit on the 30 days before ``as_of``, one version per run time.

    An empty window returns no rows and writes nothing.  The version name is
    derived from ``as_of`` and the other parameters: a rerun after a stop rewrites the incomplete
    version, and a rerun after success returns the stored statistics.
    """
    spark = tables.spark
    version = f"nightly-{params.as_of:%Y%m%d_%H%M%S}-{params.result_key}"
    if has_version(spark, store, version):
        model = load_model(spark, store, version)
        s = model.stats
        rows = [(n, i + 1, m, md, sd, int(model.manifest["sample_count"]), version)
                for i, (n, m, md, sd) in enumerate(zip(s.names, s.means, s.medians, s.stds))]
        return spark.createDataFrame(rows, "feature string, ordinal int, mean double, median double, "
                                           "std double, sample_count bigint, version string")
    matrix = checkpointed(training_matrix(tables, params))
    if matrix.isEmpty():
        return spark.createDataFrame([], "feature string, ordinal int, mean double, median double, "
                                         "std double, sample_count bigint, version string")
    stats, nodes, manifest = fit(matrix, params)
    save_model(spark, store, version, nodes, stats,
               {**manifest, "created_at": datetime.now(),
                "window_start": params.as_of - timedelta(days=params.train_days)})
    return _output(stats, version)
