"""Normalised scans of the behaviour logs.

Every scan applies the time window ``[as_of - days, as_of)`` and, when given,
the platform list and the account cohort.  Filters are written on the raw
columns before any derivation so that Catalyst pushes them into the Parquet
reader.  A cohort is either a list of uid texts or a DataFrame with a ``uid``
column (joined as a left semi join, so it may be as large as the population).
``None`` means no filter; an empty list keeps nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import (
    device_fingerprint_sql, money, partition_filter, sql_text, window_sql,
)
from riskweave.sources.tables import PARTITION_COLUMN, LogTables

Cohort = Sequence[str] | DataFrame | None
Platforms = Sequence[str] | None

# Codes used by the logs.
ROLE_CREATION = 2
ACTIVITY_EVENT = 4
ORDER_PLACED = 11
PAYMENT_SUCCESS = 1


def platform_sql(platforms: Platforms) -> str:
    if not platforms:
        return "true"
    return "platform IN (" + ", ".join(sql_text(str(p)) for p in platforms) + ")"


def platform_filter(platforms: Platforms) -> Column:
    return F.expr(platform_sql(platforms))


def apply_cohort(df: DataFrame, cohort: Cohort, col: str = "uid") -> DataFrame:
    if cohort is None:
        return df
    if isinstance(cohort, DataFrame):
        keys = cohort.select(F.col(cohort.columns[0] if col not in cohort.columns else col).alias(col))
        return df.join(keys, col, "left_semi")
    values = [str(u) for u in cohort]
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(col).isin(values))


def _log_rows(df: DataFrame, time_col: str, as_of: datetime | None, days: float | None,
              platforms: Platforms, cohort: Cohort, need_uid: bool, start: datetime | None = None) -> DataFrame:
    cond = [window_sql(time_col, as_of, days, start), platform_sql(platforms)]
    if need_uid:
        cond.append("uid IS NOT NULL")
    out = df.where(" AND ".join(f"({c})" for c in cond))
    if PARTITION_COLUMN in df.columns:
        out = out.where(partition_filter(PARTITION_COLUMN, as_of, days, start))
    if need_uid:
        out = apply_cohort(out, cohort)
    return out


DEVICE_SQL = [
    "imei", "oaid", "imei AS idfa", "idfv", "device_brand", "device_model", "os", "system_version", "network",
    "substring_index(ip, '-', 1) AS ipv4", "substring_index(ip, '-', -1) AS ipv6", "split_ua AS ua",
    "is_simulator", f"{device_fingerprint_sql()} AS device_fp",
]



def activation_scan(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                    platforms: Platforms = None) -> DataFrame:
    rows = _log_rows(tables.activation, "action_time", as_of, days, platforms, None, need_uid=False)
    return rows.selectExpr("action_time", *DEVICE_SQL)


def registration_scan(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                      platforms: Platforms = None, cohort: Cohort = None,
                      start: datetime | None = None, keep_platform: bool = False) -> DataFrame:
    rows = _log_rows(tables.registration, "game_reg_time", as_of, days, platforms, cohort, True, start)
    extra = ["platform"] if keep_platform else []
    return rows.selectExpr("uid", "game_reg_time AS action_time", *DEVICE_SQL, *extra)


def login_scan(tables: LogTables, as_of: datetime | None, days: float | None = 30,
               platforms: Platforms = None, cohort: Cohort = None, start: datetime | None = None,
               keep_platform: bool = False) -> DataFrame:
    rows = _log_rows(tables.login, "login_time", as_of, days, platforms, cohort, True, start)
    extra = ["platform"] if keep_platform else []
    return rows.selectExpr("uid", "login_time AS action_time", *DEVICE_SQL, *extra)


def role_creation_scan(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                       platforms: Platforms = None, cohort: Cohort = None,
                       start: datetime | None = None) -> DataFrame:
    rows = _log_rows(tables.role_creation.where(F.col("action_id") == ROLE_CREATION), "action_time",
                     as_of, days, platforms, cohort, True, start)
    return rows.select("uid", "role_id", "server_id", "action_time")


def activity_scan(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                  platforms: Platforms = None, cohort: Cohort = None, start: datetime | None = None) -> DataFrame:
    rows = _log_rows(tables.ingame_event.where(F.col("action_id") == ACTIVITY_EVENT), "action_time",
                     as_of, days, platforms, cohort, True, start)
    return rows.select("uid", F.col("action_id").alias("event"), "action_time")


def payment_scan(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                 platforms: Platforms = None, cohort: Cohort = None, statuses: Sequence[int] = (ORDER_PLACED,),
                 start: datetime | None = None) -> DataFrame:
    """Non-test payment rows with one of ``statuses``: uid, money, action_time, status."""
    base = tables.payment.where((F.col("test_order") == 0) & F.col("order_status_id").isin(list(statuses)))
    rows = _log_rows(base, "pay_time", as_of, days, platforms, cohort, True, start)
    return rows.select("uid", money("pay_money").alias("money"), F.col("pay_time").alias("action_time"),
                       F.col("order_status_id").alias("status"))


def order_scan(tables: LogTables, as_of: datetime | None, days: float | None = 30,
               platforms: Platforms = None, cohort: Cohort = None) -> DataFrame:
    return payment_scan(tables, as_of, days, platforms, cohort, (ORDER_PLACED,)).drop("status")


def success_payment_scan(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                         platforms: Platforms = None, cohort: Cohort = None) -> DataFrame:
    return payment_scan(tables, as_of, days, platforms, cohort, (PAYMENT_SUCCESS,)).drop("status")


def device_rows(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                platforms: Platforms = None, cohort: Cohort = None, start: datetime | None = None,
                columns: Sequence[str] | None = None, keep_platform: bool = False) -> DataFrame:
    """Registrations and logins together (repeats kept), tagged with ``is_login``.

    ``columns`` narrows the device projection before the union so that each
    branch's scan reads only what the consumer needs.
    """
    def pick(df: DataFrame, is_login: bool) -> DataFrame:
        df = df.withColumn("is_login", F.lit(is_login))
        if columns is not None:
            df = df.select("uid", "action_time", "is_login", *columns)
        return df
    if columns is not None and keep_platform:
        columns = [*columns, "platform"]
    reg = pick(registration_scan(tables, as_of, days, platforms, cohort, start, keep_platform), False)
    log = pick(login_scan(tables, as_of, days, platforms, cohort, start, keep_platform), True)
    return reg.unionByName(log)
