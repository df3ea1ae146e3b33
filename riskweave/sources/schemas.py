"""Declared schemas of the input tables.  Every column is nullable."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()

# Device columns shared by activation, registration and login rows.
DEVICE_FIELDS: list[tuple[str, T.DataType]] = [
    ("imei", _S), ("oaid", _S), ("idfv", _S), ("device_brand", _S), ("device_model", _S),
    ("os", _S), ("system_version", _S), ("split_ua", _S), ("network", _S), ("ip", _S),
    ("is_simulator", _I),
]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "activation_log": _struct([("platform", _S), ("action_time", _TS)] + DEVICE_FIELDS),
    "registration_log": _struct([("uid", _S), ("platform", _S), ("game_reg_time", _TS)] + DEVICE_FIELDS),
    "login_log": _struct([("uid", _S), ("platform", _S), ("login_time", _TS)] + DEVICE_FIELDS),
    "role_creation_log": _struct([
        ("uid", _S), ("platform", _S), ("action_id", _I), ("role_id", _S), ("server_id", _S),
        ("action_time", _TS)]),
    "ingame_event_log": _struct([("uid", _S), ("platform", _S), ("action_id", _I), ("action_time", _TS)]),
    "payment_log": _struct([
        ("uid", _S), ("platform", _S), ("pay_money", T.DecimalType(18, 2)), ("order_status_id", _I),
        ("test_order", _I), ("pay_time", _TS)]),
    "blocklist": _struct([("value", _S), ("type", _S), ("list_type", _S), ("platform", _S)]),
}

# Time column of each log.
TIME_COLUMNS: dict[str, str] = {
    "activation_log": "action_time",
    "registration_log": "game_reg_time",
    "login_log": "login_time",
    "role_creation_log": "action_time",
    "ingame_event_log": "action_time",
    "payment_log": "pay_time",
}

LOG_TABLES: tuple[str, ...] = tuple(TIME_COLUMNS)
ALL_TABLES: tuple[str, ...] = LOG_TABLES + ("blocklist",)
