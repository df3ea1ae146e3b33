"""Fitted models as versioned Parquet tables.

Layout under a store root (any Hadoop-compatible path)::

    <root>/<version>/<attempt>/nodes      forest node table
    <root>/<version>/<attempt>/stats      per-feature mean, median, std
    <root>/<version>/<attempt>/manifest   one row: metadata, written last

Every write goes to a fresh attempt folder and nothing is ever replaced.  An
attempt without a manifest is incomplete and invisible, so a stopped write
never yields a half model, and a rerun simply completes a new attempt.  Older
versions stay readable.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riskweave.catalog import FEATURE_NAMES
from riskweave.operators.scoring import FeatureStats
from riskweave.session import new_attempt

# Changes whenever the stored layout, the forest's construction or a stored job output changes.
MODEL_FORMAT = "forest-v4"

MANIFEST_SCHEMA = (
    "version string, trained_at timestamp_ntz, created_at timestamp_ntz, window_start timestamp_ntz, "
    "sample_count bigint, features array<string>, contamination double, offset double, "
    "score_min double, score_max double, psi int, n_trees int, seed int, path string"
)


class FeatureMismatch(ValueError):
    """A stored model was fitted on another ordered feature list."""


class ModelNotFound(LookupError):
    """No complete model version exists in the store."""


@dataclass
class StoredModel:
    version: str
    manifest: dict
    stats: FeatureStats
    nodes: pd.DataFrame

    @property
    def psi(self) -> int:
        return int(self.manifest["psi"])

    @property
    def score_min(self) -> float:
        return float(self.manifest["score_min"])

    @property
    def score_max(self) -> float:
        return float(self.manifest["score_max"])

    @property
    def trained_at(self) -> datetime:
        return self.manifest["trained_at"]


# Loaded versions by (store, version).  A complete version is never changed,
# so a process keeps what it has read.
_LOADED: dict[tuple[str, str], "StoredModel"] = {}


def _read_manifests(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/*/attempt-*/manifest")
    except AnalysisException:
        return None


def list_versions(spark: SparkSession, root: str) -> DataFrame:
    """Complete versions with their manifests, newest first."""
    m = _read_manifests(spark, root)
    if m is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return m.orderBy(F.col("created_at").desc(), F.col("version").desc())


def has_version(spark: SparkSession, root: str, version: str) -> bool:
    if (root, version) in _LOADED:
        return True
    m = _read_manifests(spark, root)
    return m is not None and m.where(F.col("version") == version).limit(1).count() > 0


def save_model(spark: SparkSession, root: str, version: str, nodes: DataFrame, stats: DataFrame,
               manifest: dict) -> None:
    """Write nodes and stats, then the manifest, into a new attempt folder of the version."""
    base = new_attempt(f"{root.rstrip('/')}/{version}")
    _LOADED.pop((root, version), None)
    nodes.coalesce(1).write.mode("errorifexists").parquet(f"{base}/nodes")
    stats.coalesce(1).write.mode("errorifexists").parquet(f"{base}/stats")
    row = {**manifest, "version": version, "features": list(manifest.get("features", FEATURE_NAMES)),
           "path": base}
    spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        f"{base}/manifest")


def load_model(spark: SparkSession, root: str, version: str | None = None,
               features: list[str] = FEATURE_NAMES) -> StoredModel:
    """Load the latest complete version, or a named one; refuse another feature list."""
    cached = _LOADED.get((root, version)) if version is not None else None
    if cached is not None:
        if list(cached.manifest["features"]) != list(features):
            raise FeatureMismatch(f"model {version} was fitted on another feature list")
        return cached
    m = list_versions(spark, root)
    if version is not None:
        m = m.where(F.col("version") == version)
    rows = m.limit(1).collect()
    if not rows:
        raise ModelNotFound(f"no stored model{' ' + version if version else ''} under {root}")
    manifest = rows[0].asDict()
    if list(manifest["features"]) != list(features):
        raise FeatureMismatch(f"model {manifest['version']} was fitted on another feature list")
    base = manifest["path"]
    stats = FeatureStats.from_frame(spark.read.parquet(f"{base}/stats"))
    nodes = spark.read.parquet(f"{base}/nodes").toPandas()  # bounded by the forest settings
    model = StoredModel(manifest["version"], manifest, stats, nodes)
    _LOADED[(root, model.version)] = model
    return model
