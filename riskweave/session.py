"""Session settings the operators are designed for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# Settings the plans rely on: adaptive execution re-plans joins from measured
# sizes, splits skewed join partitions (hot devices, NAT addresses) and merges
# small shuffle partitions; Arrow carries the forest's Python batches.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of :data:`RECOMMENDED_CONF` to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # a static setting on a running session keeps its value
            pass
    return spark


def work_dir(spark: SparkSession, sub: str | None = None) -> str:
    """Shared folder for written tables: the cluster's ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared folder, else this raises.  A
    session with a local master and no setting gets a fresh private folder,
    which is then also used for ``checkpoint()``.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base and sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="riskweave-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for written tables")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    base = base.rstrip("/")
    return f"{base}/{sub}" if sub else base


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back (cuts lineage, survives lost executors)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_attempt(base: str) -> str:
    """A folder below ``base`` that no earlier write used (time-ordered, then random)."""
    stamp = datetime.now().strftime("%Y%m%d%H%M%S%f")
    return f"{base.rstrip('/')}/attempt-{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def complete_attempts(spark: SparkSession, base: str) -> list[str]:
    """Attempt folders under ``base`` whose write finished (``_SUCCESS`` present), oldest first."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        child = st.getPath()
        if st.isDirectory() and child.getName().startswith("attempt-") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            out.append(child.toString())
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def write_once(df: DataFrame, base: str) -> str:
    """Write ``df`` as Parquet into a fresh attempt folder of ``base``; never replaces files."""
    path = new_attempt(base)
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_complete(spark: SparkSession, base: str) -> str | None:
    done = complete_attempts(spark, base)
    return done[-1] if done else None


def child_folders(spark: SparkSession, base: str, prefix: str) -> list[str]:
    """Sub-folders of ``base`` whose names start with ``prefix``, sorted by name."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    names = [st.getPath().toString() for st in fs.listStatus(p)
             if st.isDirectory() and st.getPath().getName().startswith(prefix)]
    return sorted(names, key=lambda s: s.rsplit("/", 1)[-1])
