"""Streaming jobs over files arriving in a folder.

Each job reads new Parquet files with the table's declared schema and keeps
its progress in a checkpoint folder, so stopping and restarting it neither
loses nor repeats a file.  The jobs run with ``trigger(availableNow=True)``
here (process what has arrived, then stop); on a cluster the same queries run
with a processing-time trigger.

Running results that must be exact over all time (distinct accounts per
device, per-account totals) are kept in Spark's state store; for large state
set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
A micro-batch writes only the keys that it changed, to
``<target>/batch-<n>/<attempt>``; now and then the newest row of every key is
merged into ``<target>/merged-<n>``, so that readers open few folders.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.functions.columns import device_fingerprint, ipv4_of
from riskweave.operators import lists
from riskweave.operators.features import merged_aggregates
from riskweave.plans.partials import partial_aggregates, slot_number, window_matrix
from riskweave.session import checkpointed, child_folders, latest_complete, write_once
from riskweave.sources.scans import ORDER_PLACED, PAYMENT_SUCCESS, Platforms
from riskweave.sources.schemas import TABLE_SCHEMAS
from riskweave.sources.tables import LogTables

MERGE_EVERY = 50  # micro-batches


def _source_pattern(spark: SparkSession, path: str) -> str:
    """A file source watches a folder; a single file is watched through a glob that matches only it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.isFile(hpath):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """New files under ``path`` (a folder, or one file) read with the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(_source_pattern(spark, path))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_logins(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Append arriving login files to a table partitioned by ``event_date``, exactly once."""
    stream = read_stream(spark, source, "login_log").withColumn("event_date", F.to_date("login_time"))
    q = (stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
         .partitionBy("event_date").outputMode("append").trigger(availableNow=True).start())
    _run(q)
    schema = T.StructType([*TABLE_SCHEMAS["login_log"].fields, T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(target)


def _finished(spark: SparkSession, target: str, prefix: str, after: int = -1) -> dict[int, str]:
    """Number and newest complete attempt of every folder ``<prefix><n>`` with ``n`` above ``after``.

    A repeated micro-batch leaves several attempts; only the newest counts.
    """
    numbered = ((int(f.rsplit("-", 1)[1]), f) for f in child_folders(spark, target, prefix))
    found = {n: latest_complete(spark, f) for n, f in numbered if n > after}
    return {n: f for n, f in found.items() if f is not None}


def newest_rows(spark: SparkSession, target: str, key: str, before: int | None = None) -> DataFrame | None:
    """The newest row of every key, with its ``batch``; None if no micro-batch has finished.

    ``before`` leaves out what was merged at that micro-batch or later.
    """
    merges = [f for f in reversed(child_folders(spark, target, "merged-"))
              if before is None or int(f.rsplit("-", 1)[1]) < before]
    last, paths = next(((int(f.rsplit("-", 1)[1]), [done]) for f in merges if (done := latest_complete(spark, f))), (-1, []))
    paths += _finished(spark, target, "batch-", last).values()
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    others = [c for c in rows.columns if c not in (key, "batch")]
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*others), "batch").alias("s"), F.max("batch").alias("batch"))
    return newest.select(key, *(F.col("s")[c].alias(c) for c in others), "batch")


def _keep_newest(stream: DataFrame, key: str, target: str, checkpoint: str, mode: str = "append",
                 result: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame | None:
    """Write ``result`` of every micro-batch, one row per changed key; return the newest row of every key."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, n: int) -> None:
        write_once(result(batch).withColumn("batch", F.lit(n).cast("bigint")), f"{target}/batch-{n:012d}")
        if n % MERGE_EVERY == MERGE_EVERY - 1:
            write_once(newest_rows(spark, target, key, before=n), f"{target}/merged-{n:012d}")

    _run(stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    newest = newest_rows(spark, target, key)
    return None if newest is None else newest.drop("batch")


def device_account_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Distinct accounts per device fingerprint over every login ever seen."""
    logins = read_stream(spark, source, "login_log", max_files).where(F.col("uid").isNotNull())
    pairs = logins.select(device_fingerprint().alias("device_fp"), "uid").dropDuplicates(["device_fp", "uid"])
    counts = pairs.groupBy("device_fp").agg(F.count(F.lit(1)).alias("account_count"))
    found = _keep_newest(counts, "device_fp", target, checkpoint, "update")
    return spark.createDataFrame([], counts.schema) if found is None else found


def payment_totals(spark: SparkSession, source: str, target: str, checkpoint: str,
                   max_files: int | None = None) -> DataFrame:
    """Running order and successful-payment totals per account."""
    pays = read_stream(spark, source, "payment_log", max_files).where(
        F.col("uid").isNotNull() & (F.col("test_order") == 0)
        & F.col("order_status_id").isin(ORDER_PLACED, PAYMENT_SUCCESS))
    money = F.coalesce(F.col("pay_money").cast("double"), F.lit(0.0))
    cols = []
    for status, p in ((ORDER_PLACED, ""), (PAYMENT_SUCCESS, "success_")):
        hit = F.col("order_status_id") == status
        cols += [F.coalesce(F.sum(F.when(hit, money)), F.lit(0.0)).alias(p + "total_payment"),
                 F.count_if(hit).cast("bigint").alias(p + "payment_count")]
    totals = pays.groupBy("uid").agg(*cols)
    found = _keep_newest(totals, "uid", target, checkpoint, "update")
    return spark.createDataFrame([], totals.schema) if found is None else found


def list_keys(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Usable allow/deny keys as list rows arrive; each key is emitted once."""
    rows = read_stream(spark, source, "blocklist")
    keys = lists.list_entry_keys(rows).where(F.col("usable")).select("type", "list_type", "key")
    keys = keys.dropDuplicates(["type", "list_type", "key"])
    q = (keys.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    _run(q)
    return spark.read.schema("type string, list_type string, key string").parquet(target)


def current_keys(changes: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Allow and deny keys after a stream of changes: type, list_type, key and ``last_change``.

    ``changes`` has ``type``, ``list_type``, ``key``, the number ``change`` and
    ``removes``.  For each key of each list the change with the highest number
    counts, whatever order they arrive in.
    """
    state = changes.groupBy(F.struct("type", "list_type", "key").alias("entry")).agg(
        F.max("change").alias("last_change"), F.max_by("removes", "change").alias("removes"))
    found = _keep_newest(state, "entry", target, checkpoint, "update")
    found = changes.sparkSession.createDataFrame([], state.schema) if found is None else found
    return found.where("NOT removes").select("entry.*", "last_change")


# Logs that features are built from.
FEATURE_LOGS = ("registration_log", "login_log", "role_creation_log", "ingame_event_log", "payment_log")


def live_features(spark: SparkSession, sources: dict[str, str], target: str, checkpoint: str, as_of: datetime, days: int = 2,
                  platforms: Platforms = None, max_files: int | None = None) -> DataFrame:
    """The feature matrix of ``[as_of - days, as_of)``, kept current as the logs in ``sources`` arrive.

    Every micro-batch is aggregated by account and hour and written once; the
    matrix adds up the hours of its window, so it needs no look at the logs.  Rows
    may come late and in any order.  ``as_of`` is a full hour and only moves
    forward: hours before its window are dropped.
    """
    oldest = slot_number(as_of - timedelta(days=days), "HOUR")
    parts: dict[str, list[DataFrame]] = {"aggregates": [], "edges": []}
    merge = {"aggregates": lambda df: merged_aggregates(df, "slot"),
             "edges": lambda df: df.groupBy("uid", "slot", "kind", "key").agg(F.max("on_platform").alias("on_platform"))}

    def stored(folder: str, before: int | None = None) -> DataFrame | None:
        """What the last merge and the micro-batches after it hold."""
        merges = [(n, path) for n, path in _finished(spark, folder, "merged-").items() if before is None or n < before]
        last, paths = (merges[-1][0], [merges[-1][1]]) if merges else (-1, [])
        paths += _finished(spark, folder, "batch-", last).values()
        return spark.read.parquet(*paths).where(F.col("slot") >= oldest) if paths else None

    for log in FEATURE_LOGS:
        def handle(batch: DataFrame, n: int, log: str = log) -> None:
            found = partial_aggregates(LogTables.from_frames(spark, **{log: batch}), "HOUR", platforms=platforms)
            for part, rows in zip(parts, found):
                folder = f"{target}/{log}/{part}"
                write_once(rows.where(F.col("slot") >= oldest), f"{folder}/batch-{n:012d}")
                if n % MERGE_EVERY == MERGE_EVERY - 1:
                    write_once(merge[part](stored(folder, before=n)), f"{folder}/merged-{n:012d}")

        _run(read_stream(spark, sources[log], log, max_files).writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{checkpoint}/{log}").trigger(availableNow=True).start())
        for part, found in parts.items():
            rows = stored(f"{target}/{log}/{part}")
            found.extend([] if rows is None else [rows])
    if not parts["edges"]:
        for part, rows in zip(parts, partial_aggregates(LogTables.from_frames(spark), "HOUR")):
            parts[part].append(rows)
    return window_matrix(*(reduce(DataFrame.unionByName, found) for found in parts.values()), "HOUR", as_of, days)


def denied_logins(spark: SparkSession, source: str, read_blocklist: Callable[[], DataFrame], target: str,
                  checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Logins whose account, device or address is denied, repeated rows included.

    ``read_blocklist`` is called for every micro-batch, so a changed list applies
    to the logins that arrive after it.
    """
    logins = read_stream(spark, source, "login_log", max_files).select(
        "uid", "login_time", device_fingerprint().alias("device_fp"), ipv4_of("ip").alias("ipv4"))

    def handle(batch: DataFrame, n: int) -> None:
        denied = lists.denied_rows(batch, lists.refresh_lists(read_blocklist()),
                                   {"uid": "uid", "device_fp": "device", "ipv4": "ip"})
        write_once(denied, f"{target}/batch-{n:012d}")

    _run(logins.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    schema = T.StructType([*logins.schema.fields, *(T.StructField(f"{k}_denied", T.BooleanType()) for k in ("uid", "device", "ip"))])
    paths = _finished(spark, target, "batch-").values()
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def rescore_touched_accounts(spark: SparkSession, source: str, target: str, checkpoint: str,
                             score: Callable[[DataFrame], DataFrame], max_files: int | None = None) -> DataFrame:
    """Rescore the accounts each micro-batch of logins touches; keep the latest score per account.

    ``score(cohort)`` returns scores for a cohort (a ``uid`` DataFrame).  It is
    called for every micro-batch and should open the tables itself, so that it
    sees the log and list files that arrived since the last one.
    """
    logins = read_stream(spark, source, "login_log", max_files).where(F.col("uid").isNotNull())
    found = _keep_newest(logins, "uid", target, checkpoint,
                         result=lambda batch: score(checkpointed(batch.select("uid").distinct())))
    if found is None:
        raise LookupError(f"no scored micro-batch under {target}")
    return found
