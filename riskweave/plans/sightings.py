"""A stored record of which accounts used each device and address, extended day by day.

A lookup by device or address in the logs reads all of them.  Here every account's
use of a key on one date is one row, and rows are stored by a hash of the key, so a
lookup opens only the folders of the keys it is asked for.  Adding dates reads only
the logs of those dates.  Dates can be added again, for example after late rows:
the same use of a key on the same date is still one use.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import complete_attempts, new_attempt
from riskweave.sources.scans import device_rows
from riskweave.sources.tables import LogTables

BUCKETS = 64  # folders by hash of the key
SCHEMA = "key_type string, key string, uid string, date date, first_seen timestamp_ntz, last_seen timestamp_ntz, bucket int"


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def add_sightings(tables: LogTables, store: str, until: datetime | None, since: datetime | None = None) -> str:
    """Record registrations and logins in ``[since, until)`` and return the folder written.

    Devices are fingerprints and addresses IPv4 ones; null and empty keys and null
    accounts are left out.
    """
    rows = device_rows(tables, until, None, start=since, columns=["device_fp", "ipv4"])
    keys = F.array(*(F.struct(F.lit(kind).alias("key_type"), F.col(c).alias("key")) for kind, c in (("device", "device_fp"), ("ip", "ipv4"))))
    seen = rows.select("uid", "action_time", F.inline(keys)).where("key <> ''").groupBy(
        "key_type", "key", "uid", F.to_date("action_time").alias("date")).agg(
        F.min("action_time").alias("first_seen"), F.max("action_time").alias("last_seen")).withColumn("bucket", _bucket(F.col("key")))
    path = new_attempt(store)
    # Adaptive execution cuts a bucket with a shared address into several files.
    seen.hint("rebalance", "bucket").sortWithinPartitions("bucket", "key", "date").write.partitionBy("bucket").parquet(path)
    return path


def sightings(spark: SparkSession, store: str, since: datetime | None = None, until: datetime | None = None,
              keys: DataFrame | None = None) -> DataFrame:
    """(key_type, key, uid, first_seen, last_seen, days_seen) on the dates from ``since`` to before ``until``.

    ``keys`` (a column ``key``) restricts the answer to some devices or addresses
    and the reading to their folders.  Both times should be midnights.
    """
    paths = complete_attempts(spark, store)
    if not paths:
        raise LookupError(f"no sightings under {store}")
    found = None
    for path in paths:  # one for each time that dates were added
        part = spark.read.schema(SCHEMA).parquet(path)
        found = part if found is None else found.unionByName(part)
    if since is not None:
        found = found.where(F.col("date") >= F.lit(since.date()))
    if until is not None:
        found = found.where(F.col("date") < F.lit(until.date()))
    if keys is not None:
        buckets = [r[0] for r in keys.select(_bucket(F.col("key"))).distinct().collect()]  # at most BUCKETS
        found = found.where(F.col("bucket").isin(buckets) if buckets else F.lit(False)).join(keys.select("key").distinct(), "key", "left_semi")
    days = found.groupBy("key_type", "key", "uid", "date").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return days.groupBy("key_type", "key", "uid").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.count("*").alias("days_seen"))
