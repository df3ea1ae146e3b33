"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from riskweave.functions.columns import (
    days_span,
    device_fingerprint,
    ipv4_of,
    ipv6_of,
    lookup_fingerprint,
    money,
    seconds_between,
    strip_ws,
    ts_literal,
    window_filter,
)

__all__ = [
    "days_span", "device_fingerprint", "ipv4_of", "ipv6_of", "lookup_fingerprint", "money",
    "seconds_between", "strip_ws", "ts_literal", "window_filter",
]
