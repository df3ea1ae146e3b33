"""The stored record of devices and addresses: extended in any way, it equals a search of the logs."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from riskweave.operators import graph
from riskweave.plans.sightings import _bucket, add_sightings, sightings
from riskweave.sources.scans import device_rows
from riskweave.sources.tables import LogTables

AS_OF = datetime(2025, 5, 1)


def from_logs(t, since=None):
    found = {}
    for r in device_rows(t, AS_OF, None, start=since, columns=["device_fp", "ipv4"]).collect():
        for kind, key in (("device", r["device_fp"]), ("ip", r["ipv4"])):
            if key:
                found.setdefault((kind, key, r["uid"]), []).append(r["action_time"])
    return {(*k, min(v), max(v), len({x.date() for x in v})) for k, v in found.items()}


def test_days_added_in_any_order_equal_the_logs(spark, data_dir, scratch):
    t = LogTables.from_dir(spark, f"{data_dir}/odd")
    add_sightings(t, scratch, AS_OF, AS_OF - timedelta(days=2))
    add_sightings(t, scratch, AS_OF - timedelta(days=2))
    add_sightings(t, scratch, AS_OF, AS_OF - timedelta(days=5))  # some days once more
    assert {tuple(r) for r in sightings(spark, scratch).collect()} == from_logs(t)
    month = sightings(spark, scratch, since=AS_OF - timedelta(days=30), until=AS_OF)
    assert {tuple(r) for r in month.collect()} == from_logs(t, AS_OF - timedelta(days=30))


def test_lookup_reads_only_the_folders_of_its_keys(spark, data_dir, scratch):
    t = LogTables.from_dir(spark, f"{data_dir}/sf0.001")
    add_sightings(t, scratch, AS_OF)
    keys = graph.accounts_per_device(t, AS_OF, 30).orderBy(F.desc("account_count"), "device_fp").limit(2).select("device_fp")
    want = graph.uids_by_device(t, keys, AS_OF, 30)
    asked = keys.select(F.col("device_fp").alias("key"))
    found = sightings(spark, scratch, since=AS_OF - timedelta(days=30), keys=asked)
    assert {(r["key"], r["uid"]) for r in found.collect()} == {tuple(r) for r in want.collect()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert sightings(spark, scratch, keys=asked.limit(0)).count() == 0
