"""Plan shape: filters reach the scan, no Cartesian product, Python only in the forest."""

from riskweave.config import RiskParams
from riskweave.operators.features import feature_matrix
from riskweave.sources.tables import LogTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matrix_plan(spark, data_dir):
    t = LogTables.from_dir(spark, f"{data_dir}/sf0.001")
    plan = _plan(feature_matrix(t, RiskParams().as_of, 2))
    assert "GreaterThanOrEqual(login_time" in plan and "LessThan(login_time" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_matrix_reads_each_log_once_for_aggregates_and_once_for_edges(spark, data_dir):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows which shuffles are reused
    try:
        plan = _plan(feature_matrix(LogTables.from_dir(spark, f"{data_dir}/sf0.001"), RiskParams().as_of, 30))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert sum("login_time" in line for line in scans) == 2 and len(scans) == 8


def test_date_partitions_are_pruned(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from riskweave.sources.scans import login_scan
    logins = spark.read.parquet(f"{data_dir}/sf0.001/login_log.parquet")
    logins.withColumn("event_date", F.to_date("login_time")).write.partitionBy("event_date").parquet(
        f"{scratch}/login_log.parquet")
    t = LogTables.from_dir(spark, scratch)
    df = login_scan(t, RiskParams().as_of, 2)
    assert "PartitionFilters: [isnotnull(event_date" in _plan(df)
    plain = login_scan(LogTables.from_dir(spark, f"{data_dir}/sf0.001"), RiskParams().as_of, 2)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, plain.collect()))


def test_only_the_forest_runs_python_when_scoring(spark, data_dir, scratch):
    from riskweave.plans import scoring, training
    from riskweave.plans.model_store import load_model
    t = LogTables.from_dir(spark, f"{data_dir}/sf0.001")
    training.train_model(t, scratch, RiskParams(n_trees=10))
    plan = _plan(scoring.trace_accounts(t, load_model(spark, scratch)))
    assert plan.count("MapInPandas") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    from riskweave.operators.graph import accounts_per_ip
    t = LogTables.from_dir(spark, f"{data_dir}/sf0.001")
    plan = _plan(accounts_per_ip(t, RiskParams().as_of, 30))
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("split_ua" not in s and "imei" not in s for s in schemas)
