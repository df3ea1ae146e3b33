"""Allow and deny lists: lookup keys, membership flags, edits as new snapshots.

The list table holds JSON payloads: ``{"uid": ...}``, ``{"ip": ...}`` or the
eight device fields.  A row's lookup key is computed with ``from_json`` so the
whole table is handled as a DataFrame; unusable rows (bad JSON, non-objects,
unknown entry or list types, empty keys) are skipped.  Membership is a join of
the keys to whatever is being flagged; deny wins over allow wherever one
outcome must be chosen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.functions.columns import FALLBACK_FIELDS, ID_FIELDS, strip_ws
from riskweave.session import checkpointed

ENTRY_TYPES = ("uid", "device", "ip")
LIST_TYPES = ("whitelist", "blacklist")
ALLOW, DENY = LIST_TYPES

_PAYLOAD = T.MapType(T.StringType(), T.StringType())


def parse_payload(value: str | Column = "value") -> Column:
    """The JSON object as a map of member to text; null for bad JSON or a non-object.

    Numbers keep their JSON text and nested values their compact JSON.  The value
    is read as the only element of an array and also as the only member of an
    object: text around it can close one of them early, but not both, so it makes
    the JSON invalid.  Names and texts must be in double quotes.
    """
    v = F.col(value) if isinstance(value, str) else value
    strict = {"allowSingleQuotes": "false"}
    element = F.from_json(F.concat(F.lit("["), v, F.lit("]")), T.ArrayType(_PAYLOAD), strict)
    member = F.from_json(F.concat(F.lit('{"value":'), v, F.lit("}")), _PAYLOAD, strict)
    return F.when((F.size(element) == 1) & (F.size(member) == 1), F.get(element, F.lit(0)))


def _member(m: Column, name: str) -> Column:
    return F.coalesce(m.getItem(name), F.lit(""))


def device_key(m: Column) -> Column:
    """First hardware id that is non-empty after stripping white space; else MD5 of the other fields."""
    ids = [F.nullif(strip_ws(_member(m, f)), F.lit("")) for f in ID_FIELDS]
    fallback = F.md5(F.concat(*[_member(m, f) for f in FALLBACK_FIELDS]))
    return F.coalesce(*ids, fallback)


def entry_key(type_col: Column, m: Column) -> Column:
    """Lookup key of an entry: the uid or ip member as text, or the device fingerprint."""
    return (F.when(m.isNull(), F.lit(None).cast("string"))
            .when(type_col == "uid", _member(m, "uid"))
            .when(type_col == "ip", _member(m, "ip"))
            .when(type_col == "device", device_key(m)))


def list_entry_keys(blocklist: DataFrame) -> DataFrame:
    """Every row with its key and whether it can be used (repeats kept)."""
    m = parse_payload("value")
    key = entry_key(F.col("type"), m)
    return blocklist.select("value", "type", "list_type", "platform", key.alias("key")).withColumn(
        "usable", F.coalesce(F.col("key").isNotNull() & (F.col("key") != "")
                             & F.col("list_type").isin(*LIST_TYPES), F.lit(False)))


def refresh_lists(blocklist: DataFrame) -> DataFrame:
    """Distinct usable ``(type, list_type, key)``; platform plays no part."""
    keys = list_entry_keys(blocklist).where(F.col("usable"))
    return keys.select("type", "list_type", "key").distinct()


def changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys of both lists tables with ``change``: added, removed or kept."""
    ident = ["type", "list_type", "key"]
    sides = before.select(*ident, F.lit(1).alias("old"), F.lit(0).alias("new")).union(after.select(*ident, F.lit(0), F.lit(1)))
    held = sides.groupBy(*ident).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return held.select(*ident, F.when(F.col("old") == 0, "added").when(F.col("new") == 0, "removed").otherwise("kept").alias("change"))


def key_flags(lists: DataFrame, entry_type: str) -> DataFrame:
    """One row per key of ``entry_type`` with ``is_whitelisted`` and ``is_blacklisted``."""
    return (lists.where(F.col("type") == entry_type).groupBy("key").agg(
        F.max(F.col("list_type") == ALLOW).alias("is_whitelisted"),
        F.max(F.col("list_type") == DENY).alias("is_blacklisted")))


def with_flags(df: DataFrame, col: str, lists: DataFrame, entry_type: str) -> DataFrame:
    """Add both list flags to ``df`` by exact match of ``col`` to the keys of ``entry_type``."""
    flags = key_flags(lists, entry_type).withColumnRenamed("key", col)
    out = df.join(flags, col, "left")
    return out.withColumns({
        "is_whitelisted": F.coalesce("is_whitelisted", F.lit(False)),
        "is_blacklisted": F.coalesce("is_blacklisted", F.lit(False)),
    })


def denied_rows(df: DataFrame, lists: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Rows of ``df`` that hit a deny key, with a flag ``<type>_denied`` for each of ``columns`` (column to entry type)."""
    denied = lists.where(F.col("list_type") == DENY)
    for column, entry_type in columns.items():
        keys = denied.where(F.col("type") == entry_type).select(
            F.col("key").alias(column), F.lit(True).alias(f"{entry_type}_denied"))
        df = df.join(keys, column, "left").withColumn(
            f"{entry_type}_denied", F.coalesce(f"{entry_type}_denied", F.lit(False)))
    flags = [f"{t}_denied" for t in columns.values()]
    return df.where(" OR ".join(flags)).select(*(c for c in df.columns if c not in columns and c not in flags), *columns, *flags)


def split_by_lists(uids: DataFrame, lists: DataFrame) -> DataFrame:
    """``status`` per uid: denied (deny wins), allowed, or normal."""
    flagged = with_flags(uids.select("uid"), "uid", lists, "uid")
    status = (F.when(F.col("is_blacklisted"), F.lit("denied"))
              .when(F.col("is_whitelisted"), F.lit("allowed")).otherwise(F.lit("normal")))
    return flagged.select("uid", status.alias("status"))


def sorted_list_keys(lists: DataFrame) -> DataFrame:
    """Keys of each (type, list_type) ascending by code point, numbered from 1.

    Keys are sorted by ranges.  A key's position is its place in its range and
    the number of keys of its list in the ranges before, so no task sees a whole list.
    """
    order = ["type", "list_type", "key"]
    ranged = checkpointed(lists.select(*order).repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    of_list = ["type", "list_type"]
    before = Window.partitionBy(*of_list).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (ranged.groupBy(*of_list, "range").count()  # a row for each list and range
             .withColumn("ahead", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    place = F.row_number().over(Window.partitionBy(*of_list, "range").orderBy("key"))
    return ranged.withColumn("place", place).join(ahead, [*of_list, "range"]).select(
        *of_list, (F.col("ahead") + F.col("place")).cast("int").alias("position"), "key")


def list_conflicts(lists: DataFrame) -> DataFrame:
    """Keys on both lists of one type; deny is the outcome for every type."""
    both = lists.groupBy("type", "key").agg(F.count_distinct("list_type").alias("n"))
    return both.where(F.col("n") == 2).select("type", "key", F.lit("deny").alias("effective"))


def blocklist_entries(blocklist: DataFrame, entry_type: str | None = None,
                      list_type: str | None = None) -> DataFrame:
    """Rows whose value is a JSON object, with key, platform ('' for null), payload and total."""
    rows = blocklist
    if entry_type is not None:
        rows = rows.where(F.col("type") == entry_type)
    if list_type is not None:
        rows = rows.where(F.col("list_type") == list_type)
    m = parse_payload("value")
    # A JSON null member reads as its JSON text, like every other non-string value.
    payload = F.transform_values(m, lambda _k, v: F.coalesce(v, F.lit("null")))
    out = rows.select(entry_key(F.col("type"), m).alias("key"), "type", "list_type",
                      F.coalesce("platform", F.lit("")).alias("platform"), payload.alias("payload"))
    out = out.where(F.col("payload").isNotNull())
    # The total is a scalar subquery: computed once, then a constant in every task.
    total = out.agg(F.count(F.lit(1))).scalar()
    return out.withColumn("total", total)


def new_entries(entry_type: str, list_type: str, keys: DataFrame, platform: str = "") -> DataFrame:
    """List rows for a batch of raw keys: white space stripped, empty keys rejected, compact JSON."""
    k = strip_ws(F.col("key"))
    rows = keys.select(k.alias("key")).where(F.col("key").isNotNull() & (F.col("key") != ""))
    member = "uid" if entry_type == "uid" else "ip"
    if entry_type not in ("uid", "ip"):
        raise ValueError("device entries are added with new_device_entries")
    return rows.select(F.to_json(F.struct(F.col("key").alias(member))).alias("value"),
                       F.lit(entry_type).alias("type"), F.lit(list_type).alias("list_type"),
                       F.lit(platform).alias("platform"), "key")


def add_list_entries(blocklist: DataFrame, batch: DataFrame) -> DataFrame:
    """Old rows unchanged plus batch rows whose (type, list_type, platform, key) is new.

    ``batch`` has ``value, type, list_type, platform, key``.  Adding the same
    batch twice adds nothing the second time.
    """
    ident = ["type", "list_type", "platform_n", "key"]
    old = list_entry_keys(blocklist).where(F.col("usable"))
    old = old.select("type", "list_type", F.coalesce("platform", F.lit("")).alias("platform_n"), "key")
    fresh = (batch.withColumn("platform_n", F.coalesce("platform", F.lit("")))
             .dropDuplicates(ident)
             .join(old, ident, "left_anti"))
    cols = ["value", "type", "list_type", "platform"]
    return blocklist.select(*cols).unionByName(fresh.select(*cols))


def remove_list_entries(blocklist: DataFrame, entry_type: str, list_type: str,
                        keys: DataFrame | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Drop every row of one list whose key is in ``keys``; also return the keys that matched nothing."""
    spark = blocklist.sparkSession
    if not isinstance(keys, DataFrame):
        keys = spark.createDataFrame([(str(k),) for k in keys], "key string")
    keys = keys.select("key").distinct()
    rows = list_entry_keys(blocklist)
    target = (F.col("type") == entry_type) & (F.col("list_type") == list_type)
    marked = rows.join(keys.withColumn("_hit", F.lit(True)), "key", "left")
    kept = marked.where(~F.coalesce(target & F.col("_hit"), F.lit(False)))
    misses = keys.join(rows.where(target).select("key"), "key", "left_anti")
    return kept.select("value", "type", "list_type", "platform"), misses


def listed_account_responses(lists: DataFrame, deviation_type: T.DataType) -> DataFrame:
    """Fixed score rows for listed accounts: denied are 1/high, allowed-only 0/low."""
    flags = key_flags(lists, "uid").withColumnRenamed("key", "uid")
    deny = F.col("is_blacklisted")
    score = F.when(deny, F.lit(1.0)).otherwise(F.lit(0.0))
    return flags.select(
        "uid", score.alias("risk_score"),
        F.when(deny, F.lit("high")).otherwise(F.lit("low")).alias("risk_label"),
        score.alias("if_score"), score.alias("zscore_component"),
        (~deny).alias("is_whitelisted"), deny.alias("is_blacklisted"),
        F.array().cast("array<string>").alias("primary_risk_types"),
        F.array().cast(T.ArrayType(deviation_type)).alias("top_anomalous_features"))
