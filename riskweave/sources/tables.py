"""Schema-checked access to the input tables.

Tables are Parquet datasets named after the table under one root path (a local
folder, HDFS or object store).  Reading checks the file schema against the
declared one and fails on a missing or mistyped column, rather than letting a
schema-on-read turn it into a column of nulls.  Only declared columns are
selected, so extra columns never reach a plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskweave.sources.list_versions import published
from riskweave.sources.schemas import ALL_TABLES, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


# A date partition column of a log, kept so window filters can prune partitions.
PARTITION_COLUMN = "event_date"


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Validate ``df`` against the declared schema of ``name``; select declared columns.

    A date column named ``event_date`` (how the streaming ingest partitions
    logs) is kept as well, so time windows also prune partitions.
    """
    declared = TABLE_SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"column {f.name} is {actual[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    keep = [F.col(f.name) for f in declared.fields]
    if isinstance(actual.get(PARTITION_COLUMN), T.DateType):
        keep.append(F.col(PARTITION_COLUMN))
    return df.select(*keep)


@dataclass
class LogTables:
    """The six behaviour logs and the list table, read lazily from one root.

    ``overrides`` replaces a table by a DataFrame (after the same schema check),
    which is how tests and streaming micro-batches feed rows in.
    """

    spark: SparkSession
    root: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str) -> "LogTables":
        """One Parquet dataset per table under ``root``; published lists replace the list table there."""
        lists = published(spark)
        return cls(spark, root.rstrip("/"), {} if lists is None else {"blocklist": lists})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "LogTables":
        """Tables given as DataFrames by name; any table not given is empty."""
        full = {n: frames.get(n, spark.createDataFrame([], TABLE_SCHEMAS[n])) for n in ALL_TABLES}
        return cls(spark, None, full)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "LogTables":
        """Tables registered in the session catalog under ``database`` (Hive, Unity, Glue...)."""
        return cls(spark, None, {n: spark.table(f"{database}.{n}") for n in ALL_TABLES})

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, properties: dict[str, str],
                  partitions: dict[str, tuple[str, int | str, int | str, int]] | None = None,
                  fetch_size: int = 50_000) -> "LogTables":
        """Tables read over JDBC, in parallel where ``partitions`` names a numeric, date or time column.

        ``partitions`` maps a table to ``(column, lower, upper, num_partitions)``,
        so each task reads one range of that column; ``fetch_size`` rows are
        fetched per round trip.  Times are read without a zone, as declared.
        """
        frames = {}
        for name in ALL_TABLES:
            reader = spark.read.format("jdbc").option("url", url).option("dbtable", name).option(
                "fetchsize", str(fetch_size)).option("preferTimestampNTZ", "true")
            for k, v in properties.items():
                reader = reader.option(k, v)
            if partitions and name in partitions:
                col, lower, upper, n = partitions[name]
                reader = (reader.option("partitionColumn", col).option("lowerBound", str(lower))
                          .option("upperBound", str(upper)).option("numPartitions", str(n)))
            frames[name] = reader.load()
        return cls(spark, None, frames)

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError(f"no root path for table {name}")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            if name in self.overrides:
                df = self.overrides[name]
            else:
                df = self.spark.read.parquet(self.path(name))
            self._cache[name] = check_schema(name, df)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "LogTables":
        """A copy that reads ``name`` from ``df``."""
        return LogTables(self.spark, self.root, {**self.overrides, name: df})

    activation = property(lambda self: self.table("activation_log"))
    registration = property(lambda self: self.table("registration_log"))
    login = property(lambda self: self.table("login_log"))
    role_creation = property(lambda self: self.table("role_creation_log"))
    ingame_event = property(lambda self: self.table("ingame_event_log"))
    payment = property(lambda self: self.table("payment_log"))
    blocklist = property(lambda self: self.table("blocklist"))


def read_log_tables(tables: LogTables) -> DataFrame:
    """Row count of every input table, each read through its declared schema."""
    parts = [tables.table(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table"), "row_count") for n in ALL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
