"""Published versions of the allow/deny table, so that edits take effect.

A version is a table that is never changed once written.  It becomes current when
a small numbered record appears that names it, and the record with the highest
number counts.  A record is put in place by a rename that fails if the number is
taken, so of two simultaneous edits one finds the other's version there and is
applied once more, on top of it.  HDFS and local disks have such a rename; an
object store needs one too.

A session whose setting :data:`SETTING` names the folder reads the current version
wherever the table is read from a folder of logs.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from py4j.protocol import Py4JJavaError

from riskweave.session import child_folders, write_once

SETTING = "spark.riskweave.lists"


class PublishedLists:
    """Versions of the list table under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def latest(self) -> int:
        """Number of the current version; 0 before the first."""
        records = child_folders(self.spark, f"{self.folder}/current", "version-")
        return int(records[-1].rsplit("-", 1)[1]) if records else 0

    def read(self, version: int | None = None) -> DataFrame:
        """The current version, or an earlier one."""
        version = version or self.latest()
        if not version:
            raise LookupError(f"no published lists under {self.folder}")
        path = self.spark.read.text(f"{self.folder}/current/version-{version:012d}").first()[0]
        return self.spark.read.parquet(path)

    def publish(self, edit: Callable[[DataFrame], DataFrame], first: DataFrame) -> int:
        """Make ``edit`` of the current version the next one and return its number.

        ``edit`` starts from ``first`` if nothing is published yet.  It is called
        again whenever another edit came first, so it should not depend on when it runs.
        """
        while True:
            before = self.latest()
            path = write_once(edit(self.read(before) if before else first), f"{self.folder}/tables")
            if self._record(before + 1, path):
                return before + 1

    def _record(self, number: int, path: str) -> bool:
        """Say that version ``number`` lies at ``path``; False if there is one already."""
        ready = f"{self.folder}/records/{uuid.uuid4().hex}"
        self.spark.createDataFrame([(path,)], "path string").coalesce(1).write.text(ready)
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (ready, f"{self.folder}/current/version-{number:012d}"))
        files = target.getFileSystem(conf)
        files.mkdirs(target.getParent())
        try:
            if files.getScheme() == "file":  # Hadoop's own rename on a local disk looks first and moves later
                os.rename(source.toUri().getPath(), target.toUri().getPath())
            else:
                options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
                jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf).rename(source, target, options)
            return True
        except (OSError, Py4JJavaError, PySparkException):
            if self.latest() < number:  # it failed for another reason
                raise
            return False


def published(spark: SparkSession) -> DataFrame | None:
    """The current lists of this session; None if it names no folder or nothing is published there."""
    folder = spark.conf.get(SETTING, None)
    lists = PublishedLists(spark, folder) if folder else None
    return lists.read() if lists and lists.latest() else None
