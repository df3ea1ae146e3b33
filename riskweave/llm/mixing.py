"""Mixing sources to target weights by Poisson replication.

A document of a source with mean repetition rate ``r`` appears ``k`` times, with
``k`` drawn from a Poisson distribution by inverting it at a number hashed from
the document.  Copies are then dealt out over the cluster in hashed order.  All
of it is DataFrame code, and reruns give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import counted_side, hash_unit
from riskweave.session import checkpointed

# A Poisson distribution with a larger mean is drawn as a sum of several with
# at most this mean each; 40 terms then hold all but 1e-16 of every one.
PART_MEAN = 8.0
TERMS = 40


def source_rates(docs: DataFrame, source_col: str = "source", text_col: str = "text", *,
                 weights: dict[str, float] | None = None, exponent: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """(source, size, weight, rate): bytes of text, target share of the mix, and mean repetitions of a document.

    ``weights`` gives the target shares, up to a common factor; sources that it
    leaves out get none.  Without it a source's share is proportional to its
    size to the power ``exponent``, which lifts small sources over large ones.
    The mix is ``epochs`` times as large as ``docs``.  Rows without a source
    form one of their own, which only the exponent can give a share.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.octet_length(F.coalesce(F.col(text_col), F.lit("")))).alias("size"))
    if weights is None:
        wanted = F.pow(F.col("size"), F.lit(exponent))
    else:
        wanted = F.lit(0.0)
        for name, w in weights.items():
            wanted = F.when(F.col("source") == F.lit(name), F.lit(float(w))).otherwise(wanted)
    sizes = checkpointed(sizes.withColumn("wanted", F.when(F.col("size") > 0, wanted).otherwise(0.0)))
    all_of = sizes.agg(F.sum("size"), F.sum("wanted")).first()
    total, wanted = float(all_of[0] or 0), float(all_of[1] or 0)
    share = F.col("wanted") / F.lit(wanted or 1.0)
    rate = F.when(F.col("size") > 0, share * F.lit(total * epochs) / F.col("size")).otherwise(F.lit(0.0))
    return sizes.select("source", "size", share.alias("weight"), rate.alias("rate"))


def poisson_steps(mean: Column) -> Column:
    """Array of the cumulative chances of 0, 1, 2, ... events at ``mean`` events on average."""
    nothing = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("steps"))
    more = lambda acc, k: F.struct(
        (acc["p"] * mean / k).alias("p"),
        F.concat(acc["steps"], F.array(F.element_at(acc["steps"], -1) + acc["p"] * mean / k)).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), nothing, more, lambda acc: acc["steps"])


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", *,
                weights: dict[str, float] | None = None, exponent: float = 0.7, epochs: float = 1.0, seed: int = 42,
                copy_col: str | None = None) -> DataFrame:
    """``docs`` with each row repeated or left out so that sources reach their target shares, in mixed order.

    The columns stay as they are; ``copy_col`` names one to add, which numbers
    the copies of a row from 0.  For ``weights``, ``exponent`` and ``epochs``
    see :func:`source_rates`.  Rows equal in id and text are drawn alike.
    """
    rates = source_rates(docs, source_col, text_col, weights=weights, exponent=exponent, epochs=epochs)
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_MEAN).cast("int"))
    rates = checkpointed(rates.select(
        F.col("source").alias("__source"), parts.alias("__parts"),
        F.when(F.col("rate") > 0, poisson_steps(F.col("rate") / parts)).otherwise(F.array(F.lit(1.0))).alias("__steps")))

    # Steps below the hashed number are counted, once for each part of the mean.
    draw = lambda part: F.size(F.filter("__steps", lambda step: step <= hash_unit(seed, part, "__drawn")))
    times = F.aggregate(F.sequence(F.lit(1), F.col("__parts")), F.lit(0), lambda n, part: n + draw(part))
    drawn = docs.withColumn("__drawn", F.xxhash64(id_col, text_col))  # texts are read once, not for every step
    copies = (drawn.join(counted_side(rates, 50_000), F.col(source_col).eqNullSafe(F.col("__source")))
              .withColumn("__times", times).where("__times > 0")
              .withColumn("__copy", F.explode(F.sequence(F.lit(0), F.col("__times") - 1))))
    place = F.xxhash64(F.lit(seed + 1), id_col, "__copy", F.octet_length(text_col))
    mixed = copies.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place")
    return mixed.select(*(docs[c] for c in docs.columns), *([F.col("__copy").alias(copy_col)] if copy_col else []))
