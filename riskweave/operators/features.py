"""Per-account features and the 25-column feature matrix.

A matrix is two aggregates joined on ``uid``:

* :func:`account_aggregates` - registrations, logins, role creations, both
  payment states and activity events, unioned into one row shape and
  aggregated in a single partially aggregated shuffle by ``uid`` (counts,
  sums, first and last times, the login-hour histogram);
* :func:`riskweave.operators.graph.edge_summary` - every per-account distinct
  count (devices, addresses, brands, models, roles, servers) and the
  cross-account maxima, from one de-duplicated ``(uid, kind, key)`` edge table.

Both sides come out hash-partitioned by ``uid``, so their join adds no
shuffle.  A hot account costs one partial row per task in the first
aggregate, and its distinct values are de-duplicated across all tasks in the
edge table, never gathered in one task.  Feature formulas are SQL text so the
driver parses each once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.catalog import FEATURE_NAMES
from riskweave.operators.graph import edge_summary, key_edges
from riskweave.sources.scans import (
    ORDER_PLACED, PAYMENT_SUCCESS, Cohort, Platforms, activity_scan, device_rows, payment_scan,
    role_creation_scan,
)
from riskweave.sources.tables import LogTables

DEVICE_FEATURES = ["distinct_device_count", "distinct_ip_count", "distinct_ip_count_daily",
                   "is_simulator_ratio", "device_brand_count", "device_model_count"]
BEHAVIOUR_FEATURES = ["register_to_first_login_seconds", "login_frequency_daily", "login_hour_entropy",
                      "role_count", "server_count", "night_activity_ratio"]
PAYMENT_FEATURES = ["total_payment_daily", "avg_payment", "payment_frequency",
                    "first_payment_time_since_register", "payment_per_activity", "payment_count_per_activity"]
SUCCESS_PREFIX = "success_"


# ---------------------------------------------------------------- aggregates

# Source tags of the unified per-account rows.
SRC_REG, SRC_LOGIN, SRC_ROLE, SRC_PAY, SRC_ACT = 0, 1, 2, 3, 4

_UNIFIED = [("t", "timestamp_ntz"), ("device_fp", "string"), ("ipv4", "string"),
            ("device_brand", "string"), ("device_model", "string"), ("is_simulator", "int"),
            ("role_id", "string"), ("server_id", "string"), ("money", "double"), ("status", "int")]


def _unify(df: DataFrame, src: str | int) -> DataFrame:
    """Project one source onto the common row shape (absent columns as typed nulls)."""
    have = set(df.columns)
    cols = ["uid", f"CAST({src} AS TINYINT) AS src"]
    for name, typ in _UNIFIED:
        source = "action_time" if name == "t" else name
        cols.append(f"CAST(`{source}` AS {typ}) AS {name}" if source in have else f"CAST(NULL AS {typ}) AS {name}")
    return df.selectExpr(*cols)


def unified_rows(rl: DataFrame | None = None, roles: DataFrame | None = None,
                 payments: DataFrame | None = None, activity: DataFrame | None = None) -> DataFrame:
    """All per-account log rows in one shape, so one ``groupBy`` computes every feature."""
    parts = []
    if rl is not None:
        parts.append(_unify(rl, f"IF(is_login, {SRC_LOGIN}, {SRC_REG})"))
    if roles is not None:
        parts.append(_unify(roles, SRC_ROLE))
    if payments is not None:
        parts.append(_unify(payments, SRC_PAY))
    if activity is not None:
        parts.append(_unify(activity, SRC_ACT))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def account_aggregates(rows: DataFrame, slot: str | None = None) -> DataFrame:
    """Counts, sums, first and last times and the login-hour histogram per account.

    With ``slot`` (SQL text over the time ``t``) there is a row for each account
    and slot, and :func:`merged_aggregates` adds any slots up again.

    One partially aggregated shuffle by uid over :func:`unified_rows`; only
    fixed-width buffers, so the stage stays in generated code and a hot
    account costs one partial row per task.  Distinct counts come from
    :func:`riskweave.operators.graph.edge_summary` instead.
    """
    rl = f"src IN ({SRC_REG}, {SRC_LOGIN})"
    login = f"src = {SRC_LOGIN}"
    aggs = [
        f"count_if({rl}) AS n_rl",
        "sum(is_simulator) AS sim_sum", "count(is_simulator) AS sim_n",
        f"min(IF({rl}, t, NULL)) AS rl_first", f"max(IF({rl}, t, NULL)) AS rl_last",
        f"min(IF(src = {SRC_REG}, t, NULL)) AS reg_first",
        f"count_if({login}) AS n_login",
        f"min(IF({login}, t, NULL)) AS login_first", f"max(IF({login}, t, NULL)) AS login_last",
        f"count_if({login} AND hour(t) < 6) AS n_night",
        *[f"count_if({login} AND hour(t) = {h}) AS h{h}" for h in range(24)],
        f"count_if(src = {SRC_ROLE}) AS n_role_rows",
    ]
    for status, p in ((ORDER_PLACED, "o_"), (PAYMENT_SUCCESS, "s_")):
        hit = f"src = {SRC_PAY} AND status = {status}"
        aggs += [f"count_if({hit}) AS {p}n", f"sum(IF({hit}, money, NULL)) AS {p}total",
                 f"min(IF({hit}, t, NULL)) AS {p}first", f"max(IF({hit}, t, NULL)) AS {p}last"]
    aggs.append(f"count_if(src = {SRC_ACT}) AS n_activity")
    by = ["uid"] + ([F.expr(slot).alias("slot")] if slot else [])
    return rows.groupBy(*by).agg(*[F.expr(a) for a in aggs])


def merged_aggregates(parts: DataFrame, *by: str) -> DataFrame:
    """One row per account (and ``by``) from several: the earliest first times, the latest last ones, and sums."""
    how = lambda name: F.min if name.endswith("_first") else F.max if name.endswith("_last") else F.sum
    return parts.groupBy("uid", *by).agg(*(how(c)(c).alias(c) for c in parts.columns if c not in ("uid", "slot")))


# ---------------------------------------------------------------- feature expressions

def _days(first: str, last: str) -> str:
    """SQL text: whole elapsed days between two times, at least 1."""
    return f"CAST(greatest(floor(timestampdiff(MICROSECOND, {first}, {last}) / 86400000000), 1) AS DOUBLE)"


def _seconds(start: str, end: str) -> str:
    return f"(timestampdiff(MICROSECOND, {start}, {end}) / 1e6)"


def _entropy() -> str:
    """-sum p ln p over the 24 hour bins (empty bins skipped)."""
    bins = ", ".join(f"CAST(h{h} AS DOUBLE)" for h in range(24))
    return (f"aggregate(array({bins}), 0D, (acc, c) -> "
            f"acc + IF(c > 0, -(c / n_login) * ln(c / n_login), 0D))")


def device_feature_columns() -> dict[str, str]:
    """SQL text of the device features over :func:`account_aggregates` joined with edge counts."""
    return {
        "distinct_device_count": "CAST(n_device AS DOUBLE)",
        "distinct_ip_count": "CAST(n_ip AS DOUBLE)",
        "distinct_ip_count_daily": f"n_ip / {_days('rl_first', 'rl_last')}",
        "is_simulator_ratio": "coalesce(sim_sum / nullif(sim_n, 0), 0D)",
        "device_brand_count": "CAST(n_brand AS DOUBLE)",
        "device_model_count": "CAST(n_model AS DOUBLE)",
    }


def behaviour_feature_columns() -> dict[str, str]:
    has = "coalesce(n_login, 0) > 0"
    return {
        "register_to_first_login_seconds": f"coalesce(greatest({_seconds('reg_first', 'login_first')}, 0D), 0D)",
        "login_frequency_daily": f"IF({has}, n_login / {_days('login_first', 'login_last')}, 0D)",
        "login_hour_entropy": f"IF({has}, {_entropy()}, 0D)",
        "role_count": "coalesce(CAST(n_role AS DOUBLE), 0D)",
        "server_count": "coalesce(CAST(n_server AS DOUBLE), 0D)",
        "night_activity_ratio": f"IF({has}, n_night / n_login, 0D)",
    }


def payment_feature_columns(p: str, prefix: str) -> dict[str, str]:
    """Features of one payment state from ``{p}n, {p}total, {p}first, {p}last``, reg_first, n_activity."""
    n, total = f"{p}n", f"coalesce({p}total, 0D)"
    d = _days(f"{p}first", f"{p}last")
    act = "coalesce(n_activity, 0)"
    feats = {
        "total_payment_daily": f"{total} / {d}",
        "avg_payment": f"{total} / {n}",
        "payment_frequency": f"{n} / {d}",
        "first_payment_time_since_register": f"coalesce(greatest({_seconds('reg_first', p + 'first')}, 0D), 0D)",
        "payment_per_activity": f"IF({act} > 0, {total} / {act}, 0D)",
        "payment_count_per_activity": f"IF({act} > 0, {n} / {act}, 0D)",
    }
    return {prefix + k: f"IF(coalesce({n}, 0) > 0, CAST({v} AS DOUBLE), 0D)" for k, v in feats.items()}


# ---------------------------------------------------------------- feature groups

def _rl(tables, as_of, days, platforms, cohort, start=None) -> DataFrame:
    return device_rows(tables, as_of, days, platforms, cohort, start,
                       columns=["device_fp", "ipv4", "device_brand", "device_model", "is_simulator"])


def _named(cols: dict[str, str]) -> list[str]:
    return [f"coalesce({c}, 0D) AS {n}" for n, c in cols.items()]


def _distinct_counts(tables, as_of, days, platforms, cohort, roles: bool) -> DataFrame:
    edges = key_edges(tables, as_of, days, platforms, attributes=True, roles=roles)
    return edge_summary(edges, cohort)


def device_features(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                    platforms: Platforms = None, cohort: Cohort = None) -> DataFrame:
    agg = account_aggregates(unified_rows(rl=_rl(tables, as_of, days, platforms, cohort)))
    counts = _distinct_counts(tables, as_of, days, platforms, cohort, roles=False)
    return agg.join(counts, "uid", "left").selectExpr("uid", *_named(device_feature_columns()))


def behaviour_features(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                       platforms: Platforms = None, cohort: Cohort = None) -> DataFrame:
    rows = unified_rows(rl=_rl(tables, as_of, days, platforms, cohort),
                        roles=role_creation_scan(tables, as_of, days, platforms, cohort))
    counts = _distinct_counts(tables, as_of, days, platforms, cohort, roles=True)
    agg = account_aggregates(rows)
    return agg.join(counts, "uid", "left").selectExpr("uid", *_named(behaviour_feature_columns()))


def _payment_features(tables, as_of, days, platforms, cohort, status: int) -> DataFrame:
    regs = _rl(tables, as_of, days, platforms, cohort).where(~F.col("is_login"))
    rows = unified_rows(rl=regs.select("uid", "action_time", "is_login"),
                        payments=payment_scan(tables, as_of, days, platforms, cohort, (status,)),
                        activity=activity_scan(tables, as_of, days, platforms, cohort))
    p, prefix = ("o_", "") if status == ORDER_PLACED else ("s_", SUCCESS_PREFIX)
    agg = account_aggregates(rows).where(F.col(p + "n") > 0)
    return agg.selectExpr("uid", *_named(payment_feature_columns(p, prefix)))


def order_payment_features(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                           platforms: Platforms = None, cohort: Cohort = None) -> DataFrame:
    return _payment_features(tables, as_of, days, platforms, cohort, ORDER_PLACED)


def success_payment_features(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                             platforms: Platforms = None, cohort: Cohort = None) -> DataFrame:
    return _payment_features(tables, as_of, days, platforms, cohort, PAYMENT_SUCCESS)


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per-account sums and counts of orders placed and successful payments (one shuffle)."""
    cols = []
    for status, p in ((ORDER_PLACED, ""), (PAYMENT_SUCCESS, "success_")):
        hit = F.col("status") == status
        cols += [F.coalesce(F.sum(F.when(hit, F.col("money"))), F.lit(0.0)).alias(p + "total_payment"),
                 F.count_if(hit).cast("bigint").alias(p + "payment_count")]
    return payments.groupBy("uid").agg(*cols)


def account_payment_totals(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                           platforms: Platforms = None, cohort: Cohort = None) -> DataFrame:
    pays = payment_scan(tables, as_of, days, platforms, cohort, (ORDER_PLACED, PAYMENT_SUCCESS))
    return payment_totals(pays)


# ---------------------------------------------------------------- matrix

def feature_matrix(tables: LogTables, as_of: datetime | None, days: float | None = 30,
                   platforms: Platforms = None, cohort: Cohort = None, start: datetime | None = None,
                   edges: DataFrame | None = None, exclude: DataFrame | None = None) -> DataFrame:
    """``uid`` + the 25 catalogue features, every value non-null.

    One row per account with registrations, logins, role creations or payments
    in the window, or with a device or address edge (edges ignore platforms);
    activity events alone give no row.  With a cohort the per-account scans are
    semi-joined to it and the cross-account counts still cover every account.
    ``exclude`` (a ``uid`` column) drops accounts before any aggregation, again
    without changing other accounts' cross-account counts.
    """
    rows = all_rows(tables, as_of, days, platforms, cohort, start)
    if exclude is not None:
        rows = rows.join(exclude.select("uid"), "uid", "left_anti")
    if edges is None:
        edges = key_edges(tables, as_of, days, platforms, start, attributes=True, roles=True)
    summary = edge_summary(edges, cohort)
    if exclude is not None:
        summary = summary.join(exclude.select("uid"), "uid", "left_anti")
    return assembled(account_aggregates(rows), summary)


def all_rows(tables: LogTables, as_of: datetime | None, days: float | None = 30, platforms: Platforms = None,
             cohort: Cohort = None, start: datetime | None = None) -> DataFrame:
    """The rows of all logs that features are built from, in one shape."""
    return unified_rows(
        rl=_rl(tables, as_of, days, platforms, cohort, start),
        roles=role_creation_scan(tables, as_of, days, platforms, cohort, start),
        payments=payment_scan(tables, as_of, days, platforms, cohort, (ORDER_PLACED, PAYMENT_SUCCESS), start),
        activity=activity_scan(tables, as_of, days, platforms, cohort, start))


def assembled(aggregates: DataFrame, summary: DataFrame, *by: str) -> DataFrame:
    """The feature matrix from :func:`account_aggregates` and :func:`riskweave.operators.graph.edge_summary`, for each value of ``by``."""
    agg = aggregates.where((F.col("n_rl") + F.col("n_role_rows") + F.col("o_n") + F.col("s_n")) > 0)
    joined = agg.join(summary, ["uid", *by], "full").where(
        F.col("n_rl").isNotNull() | F.coalesce(F.col("has_cross"), F.lit(False)))
    has = "coalesce(has_cross, false)"
    exprs = {**device_feature_columns(), **behaviour_feature_columns(),
             **payment_feature_columns("o_", ""), **payment_feature_columns("s_", SUCCESS_PREFIX),
             "accounts_per_device": f"CAST(IF({has}, coalesce(apd, 1), 0) AS DOUBLE)",
             "accounts_per_ip": f"CAST(IF({has}, coalesce(api, 1), 0) AS DOUBLE)"}
    return joined.selectExpr("uid", *by, *[f"coalesce({exprs[n]}, 0D) AS {n}" for n in FEATURE_NAMES])
