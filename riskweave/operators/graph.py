"""Account graph: which accounts share devices and IPv4 addresses.

The graph is bipartite and one hop deep: account-device and account-address
edges, and per key the number of distinct accounts on it.  Both edge kinds come
from one scan of registrations and logins, stacked into ``(uid, kind, key)``
rows, so the logs are read once for the whole graph (the same table also
carries brands, models, roles and servers for the per-account distinct counts).

Skew: the all-blank device fingerprint and shared NAT addresses are hot keys.
Distinct accounts per key are counted as a de-duplication on
``(uid, kind, key)`` followed by a partially aggregated count per key, which
spreads a hot key's accounts over all tasks instead of one.  When edges are joined
to counts, the counts of the largest keys are broadcast, since adaptive
execution cannot split that join (the counts come from an aggregate).  Edges are
joined to *counts*, never to other edges, so the work stays linear in the edge
count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.sources.scans import (
    Cohort, Platforms, apply_cohort, device_rows, platform_filter, role_creation_scan,
)
from riskweave.sources.tables import LogTables

DEVICE = "device"
IP = "ip"
BRAND = "brand"
MODEL = "model"
ROLE = "role"
SERVER = "server"


def key_edges(tables: LogTables, as_of: datetime | None, days: float | None = 30,
              platforms: Platforms = None, start: datetime | None = None,
              attributes: bool = False, roles: bool = False, slot: str | None = None) -> DataFrame:
    """Distinct ``(uid, kind, key)`` edges, with ``on_platform``; with ``slot`` (SQL text over ``action_time``) for each slot.

    Device and IPv4 edges come from registrations and logins on every platform;
    ``on_platform`` is true when at least one row of the edge passes the
    platform filter (edges ignore platforms, key counts respect them).  With
    ``attributes`` the table also holds the account's on-platform brands and
    models, with ``roles`` its roles and servers, so every per-account distinct
    count is a plain count over this one de-duplicated table: the distinct
    pass is spread over ``(uid, kind, key)``, so a hot account or key does not
    land in one task.  Null keys are dropped.
    """
    cols = ["device_fp", "ipv4"] + (["device_brand", "device_model"] if attributes else [])
    rows = device_rows(tables, as_of, days, None, None, start, columns=cols, keep_platform=bool(platforms))
    on = F.coalesce(platform_filter(platforms), F.lit(False)) if platforms else F.lit(True)
    rows = rows.withColumn("on_platform", on)
    by = ["uid"] + (["slot"] if slot else [])
    slotted = lambda df: df.withColumn("slot", F.expr(slot)) if slot else df
    kinds = [(DEVICE, F.col("device_fp")), (IP, F.col("ipv4"))]
    if attributes:
        kinds += [(BRAND, F.when(F.col("on_platform"), F.col("device_brand"))),
                  (MODEL, F.when(F.col("on_platform"), F.col("device_model")))]
    stacked = slotted(rows).select(*by, "on_platform", F.explode(F.array(
        *[F.struct(F.lit(k).alias("kind"), v.alias("key")) for k, v in kinds])).alias("e"))
    stacked = stacked.select(*by, "on_platform", "e.kind", "e.key")
    if roles:
        role_rows = role_creation_scan(tables, as_of, days, platforms, None, start)
        stacked = stacked.unionByName(slotted(role_rows).select(*by, F.lit(True).alias("on_platform"), F.explode(F.array(
            F.struct(F.lit(ROLE).alias("kind"), F.col("role_id").alias("key")),
            F.struct(F.lit(SERVER).alias("kind"), F.col("server_id").alias("key")))).alias("e"))
            .select(*by, "on_platform", "e.kind", "e.key"))
    stacked = stacked.where(F.col("key").isNotNull())
    return stacked.groupBy(*by, "kind", "key").agg(F.max("on_platform").alias("on_platform"))


def _countable(kind: str):
    cond = F.col("kind") == kind
    if kind == IP:
        cond = cond & F.col("key").isNotNull() & (F.col("key") != "")
    return cond


def _picked(edges: DataFrame, which: Column) -> DataFrame:
    """The ``edges`` for which ``which`` is true, picked after they are de-duplicated.

    Only ``on_platform`` is known no earlier than that, so the condition names it.
    A condition on the other columns would move into the scan, and each use of
    the edge table would read the logs and shuffle them anew.
    """
    return edges.where(F.when(F.col("on_platform").isNotNull(), which).otherwise(F.isnull("on_platform")))


def key_account_counts(edges: DataFrame, kind: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Distinct accounts per ``(kind, key)``, and ``by``, over platform-filtered edges.

    ``edges`` is already distinct on ``(uid, kind, key)``, so a plain partially
    aggregated count is exact and a hot key costs one row per map task.
    """
    e = _picked(edges, F.col("on_platform") & (_countable(kind) if kind else _countable(DEVICE) | _countable(IP)))
    return e.groupBy("kind", "key", *by).agg(F.count(F.lit(1)).alias("account_count"))


def uid_device_edges(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                     cohort: Cohort = None) -> DataFrame:
    rows = device_rows(tables, as_of, days, None, cohort, columns=["device_fp"])
    return rows.select("uid", "device_fp").distinct()


def uid_ip_edges(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                 cohort: Cohort = None) -> DataFrame:
    rows = device_rows(tables, as_of, days, None, cohort, columns=["ipv4"])
    return rows.select("uid", "ipv4").distinct()


def _restrict(df: DataFrame, keys: Sequence[str] | DataFrame | None, col: str) -> DataFrame:
    return apply_cohort(df, keys, col) if keys is not None else df


def accounts_per_device(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                        platforms: Platforms = None, keys: Sequence[str] | DataFrame | None = None) -> DataFrame:
    rows = device_rows(tables, as_of, days, platforms, columns=["device_fp"])
    rows = _restrict(rows, keys, "device_fp")
    pairs = rows.select("device_fp", "uid").distinct()
    return pairs.groupBy("device_fp").agg(F.count(F.lit(1)).alias("account_count"))


def accounts_per_ip(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                    platforms: Platforms = None, keys: Sequence[str] | DataFrame | None = None) -> DataFrame:
    rows = device_rows(tables, as_of, days, platforms, columns=["ipv4"])
    rows = rows.where(F.col("ipv4").isNotNull() & (F.col("ipv4") != ""))
    rows = _restrict(rows, keys, "ipv4")
    pairs = rows.select("ipv4", "uid").distinct()
    return pairs.groupBy("ipv4").agg(F.count(F.lit(1)).alias("account_count"))


def approx_accounts_per_device(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                               platforms: Platforms = None, log2_cells: int = 14) -> DataFrame:
    """HyperLogLog estimate per device, within about 1%: no distinct pass, and sketches that are small for few accounts."""
    rows = device_rows(tables, as_of, days, platforms, columns=["device_fp"])
    return rows.groupBy("device_fp").agg(_about_distinct("uid", log2_cells).alias("account_count"))


def approx_accounts_per_ip(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                           platforms: Platforms = None, log2_cells: int = 14) -> DataFrame:
    rows = device_rows(tables, as_of, days, platforms, columns=["ipv4"])
    rows = rows.where(F.col("ipv4").isNotNull() & (F.col("ipv4") != ""))
    return rows.groupBy("ipv4").agg(_about_distinct("uid", log2_cells).alias("account_count"))


def _about_distinct(col: str, log2_cells: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.encode(col, "UTF-8"), log2_cells))


def uids_by_device(tables: LogTables, keys: Sequence[str] | DataFrame, as_of: datetime | None,
                   days: float | None = 30, platforms: Platforms = None) -> DataFrame:
    """Reverse lookup of many devices at once: distinct ``(device_fp, uid)``."""
    rows = device_rows(tables, as_of, days, platforms, columns=["device_fp"])
    return _restrict(rows, keys, "device_fp").select("device_fp", "uid").distinct()


def uids_by_ip(tables: LogTables, keys: Sequence[str] | DataFrame, as_of: datetime | None,
               days: float | None = 30, platforms: Platforms = None) -> DataFrame:
    rows = device_rows(tables, as_of, days, platforms, columns=["ipv4"])
    return _restrict(rows, keys, "ipv4").select("ipv4", "uid").distinct()


# So many keys at most are joined where their edges lie.  Any other key has less than this fraction of all edges.
LARGEST_KEYS = 10_000
# A cohort's keys are spread over this many join partitions each.
SALTS = 16


def _with_counts(edges: DataFrame, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``edges`` of the keys in ``counts``, with ``account_count``.

    The keys with the most accounts are broadcast, so their edges are not
    shuffled; the others meet their count by one shuffle, without copies.
    """
    largest = counts.orderBy(F.desc("account_count"), "kind", "key", *by).limit(LARGEST_KEYS).withColumnRenamed("account_count", "largest")
    found = edges.join(F.broadcast(largest), ["kind", "key", *by], "left")
    # Edges that have their count already go anywhere: no key is called by an account under this kind.
    done = F.col("largest").isNotNull()
    rest = found.select("uid", *by, "largest", F.col("kind").alias("of"), F.when(done, "").otherwise(F.col("kind")).alias("kind"),
                        F.when(done, F.col("uid")).otherwise(F.col("key")).alias("key"))
    joined = rest.join(counts, ["kind", "key", *by], "left").select(
        "uid", *by, F.col("of").alias("kind"), F.coalesce("largest", "account_count").alias("account_count"))
    return joined.where("account_count IS NOT NULL")


def _on_key(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``df`` joined to ``keys`` (one row per kind and key), with every key spread over :data:`SALTS` partitions."""
    left = df.withColumn("salt", F.pmod(F.hash("uid"), F.lit(SALTS)))
    right = keys.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return left.join(right, ["kind", "key", "salt"], how).drop("salt")


def edge_summary(edges: DataFrame, cohort: Cohort = None, by: Sequence[str] = ()) -> DataFrame:
    """Per account: distinct on-platform counts per kind and the two cross-account maxima.

    The distinct counts need no join.  Device and address edges are joined to the
    keys that more than one account uses; on any other key the account is alone.
    Counts cover every account on the key; for a cohort, only keys that it
    touches are counted.  ``has_cross`` marks accounts with a qualifying device
    or address edge.  With ``by`` (more columns of ``edges``) each of their values
    is summed up by itself.
    """
    kind, on = F.col("kind"), F.col("on_platform")
    crossable = (F.col("uid") != "") & ((kind == DEVICE) | ((kind == IP) & (F.col("key") != "")))
    mine = edges if cohort is None else apply_cohort(edges, cohort)
    own = mine.groupBy("uid", *by).agg(
        *[F.count_if((kind == k) & on).alias(f"n_{k}") for k in (DEVICE, IP, BRAND, MODEL, ROLE, SERVER)],
        F.max(crossable).alias("has_cross"))
    crossing = _picked(mine, crossable).select("uid", "kind", "key", *by)
    counted = edges if cohort is None else _on_key(edges, crossing.select("kind", "key").distinct(), "left_semi")
    shared = key_account_counts(counted, by=by).where(F.col("account_count") > 1)
    most = _with_counts(crossing, shared, by).groupBy("uid", *by).agg(
        F.max(F.when(kind == DEVICE, F.col("account_count"))).alias("apd"),
        F.max(F.when(kind == IP, F.col("account_count"))).alias("api"))
    return own.join(most, ["uid", *by], "left")


def cross_columns() -> list:
    """accounts_per_device and accounts_per_ip: at least 1 with a qualifying edge, else 0."""
    has = F.coalesce(F.col("has_cross"), F.lit(False))
    return [F.when(has, F.coalesce("apd", F.lit(1))).otherwise(F.lit(0)).cast("double").alias("accounts_per_device"),
            F.when(has, F.coalesce("api", F.lit(1))).otherwise(F.lit(0)).cast("double").alias("accounts_per_ip")]


def cross_account_features(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                           platforms: Platforms = None, cohort: Cohort = None,
                           edges: DataFrame | None = None) -> DataFrame:
    """Per account, the most accounts on any one of its devices and of its IPv4 addresses.

    For a cohort only the cohort's edges are kept, and counts are computed only
    for keys those edges touch, but every count still covers all accounts on
    the key.
    """
    edges = edges if edges is not None else key_edges(tables, as_of, days, platforms)
    summary = edge_summary(edges, cohort)
    return summary.where(F.col("has_cross")).select("uid", *cross_columns())


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """Top ``n`` rows by ``order`` with a 1-based rank (per-task top-n, then one small merge)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def shared_device_ranking(cross: DataFrame, n: int = 100) -> DataFrame:
    ranked = _ranked(cross, [F.col("accounts_per_device").desc(), F.col("uid").asc()], n)
    return ranked.select("rank", "uid", F.col("accounts_per_device").cast("bigint").alias("accounts_per_device"))


def busiest_keys(counts: DataFrame, key_col: str, flags: DataFrame, n: int = 50) -> DataFrame:
    """Top ``n`` keys by account count with their allow/deny flags (``flags``: key, list_type)."""
    ranked = _ranked(counts, [F.col("account_count").desc(), F.col(key_col).asc()], n)
    f = flags.groupBy(F.col("key").alias(key_col)).agg(
        F.max(F.col("list_type") == "whitelist").alias("is_whitelisted"),
        F.max(F.col("list_type") == "blacklist").alias("is_blacklisted"))
    out = ranked.join(f, key_col, "left")
    return out.select("rank", key_col, "account_count",
                      F.coalesce("is_whitelisted", F.lit(False)).alias("is_whitelisted"),
                      F.coalesce("is_blacklisted", F.lit(False)).alias("is_blacklisted"))


__all__ = [
    "key_edges", "key_account_counts", "uid_device_edges", "uid_ip_edges", "accounts_per_device",
    "accounts_per_ip", "approx_accounts_per_device", "approx_accounts_per_ip", "uids_by_device",
    "uids_by_ip", "cross_account_features", "shared_device_ranking", "busiest_keys", "platform_filter",
]
