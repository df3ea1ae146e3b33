"""Groups of accounts that act together: hardware rings and registration bursts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.columns import ID_FIELDS
from riskweave.operators.components import connected_components
from riskweave.operators.lists import DENY, refresh_lists
from riskweave.session import checkpointed
from riskweave.sources.scans import Platforms, device_rows, registration_scan
from riskweave.sources.tables import LogTables


def account_rings(tables: LogTables, as_of: datetime | None, days: float | None = 30) -> DataFrame:
    """One row per account that shares hardware with another, with its ring and the ring's size.

    Accounts are linked by the first non-empty hardware id of a row; the hash that
    stands in for missing ids names a device type and links nothing.  Each device
    links its accounts to the smallest of them, so links grow with the logs and
    not with the square of a device's accounts.
    """
    hardware = F.coalesce(*(F.nullif(F.col(c), F.lit("")) for c in ID_FIELDS))
    rows = device_rows(tables, as_of, days, columns=ID_FIELDS).where("uid <> ''")
    used = checkpointed(rows.select("uid", hardware.alias("hardware")).where("hardware IS NOT NULL").distinct())
    devices = checkpointed(used.groupBy("hardware").agg(F.min("uid").alias("first"), F.count("*").alias("accounts")))
    links = used.join(devices.where("accounts > 1"), "hardware").select("first", "uid")
    rings = connected_components(links, "first", "uid").select(
        F.col("node").alias("uid"), F.col("component").alias("ring_id"))

    denied = refresh_lists(tables.blocklist).where((F.col("type") == "uid") & (F.col("list_type") == DENY))
    members = rings.join(denied.select(F.col("key").alias("uid"), F.lit(1).alias("denied")), "uid", "left")
    accounts = members.groupBy("ring_id").agg(F.count("*").alias("ring_accounts"), F.count("denied").alias("denied_accounts"))
    hardware_ids = devices.join(rings, devices["first"] == rings["uid"]).groupBy("ring_id").agg(
        F.count("*").alias("ring_devices"))
    sizes = checkpointed(accounts.join(hardware_ids, "ring_id"))
    return rings.join(sizes, "ring_id").select("uid", "ring_id", "ring_accounts", "ring_devices", "denied_accounts")


def registration_bursts(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                        platforms: Platforms = None, hours: int = 24) -> DataFrame:
    """Per IPv4 address, the most accounts registered from it within ``hours``, and when that window starts.

    An account is in the window from ``t`` on if ``t`` lies in the ``hours`` up to
    one of its registrations, so accounts in a window are intervals that cover
    ``t``.  Their starts and ends are summed up per minute first, then within each
    minute: a busy address is spread over its minutes.
    """
    rows = registration_scan(tables, as_of, days, platforms).where("ipv4 <> ''").select(
        "ipv4", "uid", F.col("action_time").alias("t")).distinct()
    before = F.lag("t").over(Window.partitionBy("ipv4", "uid").orderBy("t"))
    spans = rows.select("ipv4", "t", before.isNull().alias("new"), F.greatest(
        before, F.col("t") - F.expr(f"INTERVAL {int(hours)} HOURS")).alias("after"))
    steps = spans.select("ipv4", F.inline(F.array(
        F.struct(F.col("after").alias("t"), F.lit(1).alias("step"), F.lit(False).alias("starts"), F.lit(False).alias("new")),
        F.struct(F.col("t"), F.lit(-1).alias("step"), F.lit(True).alias("starts"), F.col("new")))))
    steps = checkpointed(steps.groupBy("ipv4", "t").agg(
        F.sum("step").alias("step"), F.max("starts").alias("starts"), F.count_if("new").alias("new"))
        .withColumn("minute", F.struct(F.to_date("t").alias("d"), F.hour("t").alias("h"), F.minute("t").alias("m"))))

    earlier = lambda *group: Window.partitionBy(*group[:-1]).orderBy(group[-1]).rowsBetween(Window.unboundedPreceding, -1)
    minutes = steps.groupBy("ipv4", "minute").agg(F.sum("step").alias("step")).select(
        "ipv4", "minute", F.coalesce(F.sum("step").over(earlier("ipv4", "minute")), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("step").over(earlier("ipv4", "minute", "t")), F.lit(0))
    covered = steps.withColumn("within", within).where("starts").join(minutes, ["ipv4", "minute"]).select(
        "ipv4", "t", "new", (F.col("base") + F.col("within")).alias("accounts"))
    first = covered.groupBy("ipv4", "accounts").agg(F.min("t").alias("t"), F.sum("new").alias("new"))
    return first.groupBy("ipv4").agg(F.sum("new").alias("accounts"), F.max("accounts").alias("peak_accounts"),
                                     F.max_by("t", "accounts").alias("peak_start"))
