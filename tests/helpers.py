"""Builders for small hand-made log tables."""

from __future__ import annotations

from datetime import datetime

from riskweave.sources.schemas import TABLE_SCHEMAS
from riskweave.sources.tables import LogTables

DEVICE_KEYS = ["imei", "oaid", "idfv", "device_brand", "device_model", "os", "system_version", "split_ua",
               "network", "ip", "is_simulator"]


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def device(imei="", oaid="", idfv=None, brand="X", model="X1", os_="android", version="10", ua="ua",
           network="wifi", ip="1.1.1.1", sim=0) -> dict:
    return dict(imei=imei, oaid=oaid, idfv=idfv, device_brand=brand, device_model=model, os=os_,
                system_version=version, split_ua=ua, network=network, ip=ip, is_simulator=sim)


def rows(spark, table: str, records: list[dict]):
    schema = TABLE_SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in records]
    return spark.createDataFrame(data, schema)


def tables(spark, **records) -> LogTables:
    return LogTables.from_frames(spark, **{name: rows(spark, name, recs) for name, recs in records.items()})
