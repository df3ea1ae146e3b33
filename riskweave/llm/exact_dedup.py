"""Exact duplicates by progressive refinement.

Rows are grouped by text length, then by a hash of the first characters, and
only rows that still share both with another row get their full text hashed.
Texts are never shuffled: the pairs of length and hash that several rows share
are marked in a bitmap of fixed size, which every executor holds.  A chance hit
there only costs one more hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import counted_side
from riskweave.session import checkpointed

BITMAP_BITS = 1 << 27  # 16 MB
ROW_BITS = 1 << 15  # what Spark's bitmap functions put into one row


def _marked(rows: DataFrame, shared: DataFrame, bits: int) -> DataFrame:
    """``rows`` with ``marked``: whether the bit of their ``size`` and ``head`` is set for any row of ``shared``."""
    bit = F.pmod(F.xxhash64("size", "head"), F.lit(bits))
    bitmap = shared.select(bit.alias("bit")).groupBy(F.expr(f"bit div {ROW_BITS}").alias("part")).agg(
        F.bitmap_construct_agg(F.col("bit") % ROW_BITS).alias("bitmap"))  # at most bits / ROW_BITS rows
    placed = rows.withColumn("bit", bit).withColumn("part", F.expr(f"bit div {ROW_BITS}"))
    byte = F.conv(F.hex(F.expr(f"substring(bitmap, cast(bit % {ROW_BITS} div 8 as int) + 1, 1)")), 16, 10).cast("int")
    hit = F.expr("shiftright(byte, cast(bit % 8 as int)) & 1 = 1")
    return placed.join(F.broadcast(bitmap), "part", "left").withColumn("byte", byte).withColumn(
        "marked", F.coalesce(hit, F.lit(False))).drop("bit", "part", "byte", "bitmap")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                     carry: dict[str, Column] | None = None, prefix_chars: int = 256,
                     bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Texts are equal when identical; a null text counts as empty.  Of equal texts
    the row with the largest id stays.  A row without an id cannot be referred
    to and forms a group of its own.  Rows that repeat both id and text are all
    reported as ``kept``; ``same_row`` says how many there are, and
    :func:`drop_duplicates` leaves one.  ``digest`` is the SHA-256 of the text
    where it was needed.
    """
    carry = carry or {}
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.octet_length(text).alias("size")
    head = F.xxhash64(F.substring(text, 1, prefix_chars)).alias("head")

    sizes = checkpointed(docs.groupBy(size).count().where("count > 1").select("size"))
    heads = checkpointed(docs.select(size, head).join(counted_side(sizes), "size")
                         .groupBy("size", "head").count().where("count > 1").select("size", "head"))

    columns = [F.col(id_col).alias("id"), size, head, text.alias("body"),
               F.struct(F.lit(0).alias("_"), *(c.alias(n) for n, c in carry.items())).alias("carried")]
    rows = checkpointed(_marked(docs.select(*columns), heads, bitmap_bits).select(
        "id", "carried", F.when(F.col("marked") & F.col("id").isNotNull(), F.sha2("body", 256)).alias("digest")))

    hashed = rows.where("digest IS NOT NULL")
    groups = checkpointed(
        hashed.groupBy("digest", "id").agg(F.count("*").alias("n"))
        .groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"),
                               F.max_by("n", "id").alias("same_row")))
    names = ["id", "keep_id", "group_size", "same_row", "digest", "carried"]
    alone = rows.where("digest IS NULL").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(1).cast("long").alias("same_row"), "digest", "carried")
    found = hashed.join(groups, "digest").select(*names).unionByName(alone)
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(True)).alias("kept"), "same_row", "digest",
        *(F.col("carried")[n].alias(n) for n in carry))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest id.

    All columns stay.  Rows without an id stay.
    """
    found = duplicate_groups(docs, id_col, text_col).select(
        F.col(id_col).alias("__id"), F.col("digest").alias("__digest"), "kept", "same_row")
    found = checkpointed(found.where("NOT kept OR same_row > 1").distinct())
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    here = lambda other: (F.col(id_col) == other["__id"]) & (digest == other["__digest"])

    gone = found.where("NOT kept").select("__id", "__digest")
    kept = docs.join(counted_side(gone), here(gone), "left_anti")
    again = found.where("kept").select("__id", "__digest")
    if again.isEmpty():
        return kept
    again = counted_side(again)
    once = (kept.join(again, here(again), "left_semi").withColumn("__digest", digest)
            .dropDuplicates([id_col, "__digest"]).drop("__digest"))
    return kept.join(again, here(again), "left_anti").unionByName(once)
