"""Scalar column expressions: IP split, device fingerprints, money, time spans.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and filters on them can still be pushed below a projection.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex that strips leading and trailing Unicode white space (tabs included).
_WS_EDGES = r"(?U)^\s+|\s+$"
_DAY_MICROS = 86_400_000_000

# Fields hashed, in this order, when a device has none of its three hardware ids.
FALLBACK_FIELDS = ("device_brand", "device_model", "os", "system_version", "split_ua")
ID_FIELDS = ("imei", "oaid", "idfv")


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def sql_text(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_sql(x: float) -> str:
    """A double literal in SQL text that parses back to exactly ``x``."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def ts_sql(ts: datetime) -> str:
    return f"TIMESTAMP_NTZ '{ts.strftime('%Y-%m-%d %H:%M:%S.%f')}'"


def ts_literal(ts: datetime) -> Column:
    """A zone-free timestamp literal (a constant, so comparisons with it reach the scan)."""
    return F.expr(ts_sql(ts))


def window_sql(time_col: str, as_of: datetime | None, days: float | None, start: datetime | None = None) -> str:
    """SQL text of ``start <= t < as_of``; ``start`` defaults to ``as_of - days``."""
    parts = []
    if start is None and as_of is not None and days is not None:
        start = as_of - timedelta(days=days)
    if start is not None:
        parts.append(f"`{time_col}` >= {ts_sql(start)}")
    if as_of is not None:
        parts.append(f"`{time_col}` < {ts_sql(as_of)}")
    return " AND ".join(parts) or "true"


def window_filter(time_col: str | Column, as_of: datetime | None, days: float | None,
                  start: datetime | None = None) -> Column:
    """``start <= t < as_of``; ``start`` defaults to ``as_of - days``; ``None`` parts are open."""
    if isinstance(time_col, str):
        return F.expr(window_sql(time_col, as_of, days, start))
    t = time_col
    cond = F.lit(True)
    if start is None and as_of is not None and days is not None:
        start = as_of - timedelta(days=days)
    if start is not None:
        cond = cond & (t >= ts_literal(start))
    if as_of is not None:
        cond = cond & (t < ts_literal(as_of))
    return cond


def partition_filter(date_col: str, as_of: datetime | None, days: float | None,
                     start: datetime | None = None) -> Column:
    """Dates that can hold rows of the window, for pruning date-partitioned logs."""
    d = F.col(date_col)
    cond = F.lit(True)
    if start is None and as_of is not None and days is not None:
        start = as_of - timedelta(days=days)
    if start is not None:
        cond = cond & (d >= F.lit(start.date()))
    if as_of is not None:
        cond = cond & (d <= F.lit(as_of.date()))
    return cond


def ipv4_of(ip: str | Column = "ip") -> Column:
    """Text before the first '-' (the whole value when it has none)."""
    return F.substring_index(_c(ip), "-", 1)


def ipv6_of(ip: str | Column = "ip") -> Column:
    """Text after the last '-' (the whole value when it has none)."""
    return F.substring_index(_c(ip), "-", -1)


def _md5_fallback(prefix: str = "") -> Column:
    return F.md5(F.concat_ws("", *[F.coalesce(F.col(prefix + f), F.lit("")) for f in FALLBACK_FIELDS]))


def device_fingerprint_sql(prefix: str = "") -> str:
    """SQL text of the log fingerprint (see :func:`device_fingerprint`)."""
    ids = ", ".join(f"nullif(`{prefix}{f}`, '')" for f in ID_FIELDS)
    fallback = ", ".join(f"coalesce(`{prefix}{f}`, '')" for f in FALLBACK_FIELDS)
    return f"coalesce({ids}, md5(concat_ws('', {fallback})))"


def device_fingerprint(prefix: str = "") -> Column:
    """Log fingerprint: first non-empty imei, oaid, idfv (untrimmed), else MD5 of the fallback fields."""
    return F.expr(device_fingerprint_sql(prefix))


def strip_ws(x: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_c(x), _WS_EDGES, "")


def lookup_fingerprint(prefix: str = "") -> Column:
    """Lookup fingerprint: as :func:`device_fingerprint` but the three ids are stripped first."""
    ids = [F.nullif(strip_ws(F.coalesce(F.col(prefix + f), F.lit(""))), F.lit("")) for f in ID_FIELDS]
    return F.coalesce(*ids, _md5_fallback(prefix))


def money(x: str | Column) -> Column:
    """Amount as double; null or unparseable becomes 0.0 (the row still counts)."""
    d = _c(x).try_cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end) / F.lit(1e6)


def days_span(first: str | Column, last: str | Column) -> Column:
    """Whole elapsed days between two times, at least 1 (47h59m gives 1)."""
    whole = F.floor(micros_between(first, last) / F.lit(_DAY_MICROS))
    return F.greatest(whole, F.lit(1)).cast("double")
