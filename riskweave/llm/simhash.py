"""Near duplicates by 64-bit SimHash, with pigeonring filtering.

Cut two fingerprints into ``m`` segments on a ring.  If they differ in at most
``t`` bits, some segment starts a chain in which the first ``n`` segments differ
in at most ``n * t / m`` bits, for every ``n``.  So the first segment is equal,
and so are a few of those close behind it: such sets of equal segments are the
bucket keys.  Within a bucket, pairs must pass the whole chain, segment by
segment, the last step being the full Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import counted_side
from riskweave.operators.components import connected_components
from riskweave.session import checkpointed

BUCKET_ROWS = 4096  # larger buckets are compared tile by tile, in tasks of their own
SHORT_RUN = 16  # buckets up to this size are compared many at a time


def text_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of the shingle hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # on bytes: ASCII letters and white space
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65_536):
        hashes = [digest(joined[s:e], 42) for s, e in zip(starts[i:i + 65_536], ends[i:i + 65_536])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(id, fingerprint) of every row of ``docs``; the 64 bits are held in a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("fingerprint"))


class Ring:
    """Segments, bucket keys and chain budgets for a distance of at most ``max_bits``."""

    def __init__(self, max_bits: int, segments: int, equal: int) -> None:
        self.max_bits, self.segments, self.equal = max_bits, segments, equal
        self.cuts = [64 * i // segments for i in range(segments + 1)]
        self.budgets = [n * max_bits // segments for n in range(1, segments + 1)]
        # The k-th equal segment of a chain comes no later than latest[k].
        latest = [next((n for n in range(segments) if n + 1 - self.budgets[n] > k), None) for k in range(equal)]
        if latest[0] != 0 or None in latest:
            raise ValueError(f"{segments} segments at {max_bits} bits do not give {equal} equal segments")
        self.sets = [(0, *rest) for rest in combinations(range(1, segments), equal - 1)
                     if all(p <= last for p, last in zip(rest, latest[1:]))]
        masks = [((1 << (b - a)) - 1) << a for a, b in zip(self.cuts, self.cuts[1:])]
        self.chains = np.array([[sum(masks[(s + j) % segments] for j in range(n)) for n in range(1, segments + 1)]
                                for s in range(segments)], np.uint64)

    def keys(self, fingerprint: Column) -> Column:
        """Array of (start, key), one for each start and set of equal segments behind it."""
        found = []
        for start in range(self.segments):
            for number, behind in enumerate(self.sets):
                key = F.lit(number).cast("long")
                for p in behind:
                    low, high = self.cuts[(start + p) % self.segments], self.cuts[(start + p) % self.segments + 1]
                    part = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
                    key = F.shiftleft(key, high - low).bitwiseOR(part)
                found.append(F.struct(F.lit(start).alias("start"), key.alias("key")))
        return F.array(*found)

    def close(self, differing: np.ndarray, start: np.ndarray | int) -> np.ndarray:
        """Positions whose differing bits stay within the chain's budgets from ``start`` on."""
        left = np.arange(len(differing))
        for n, budget in enumerate(self.budgets):
            masks = self.chains[start if np.isscalar(start) else start[left], n]
            left = left[np.bitwise_count(differing[left] & masks) <= budget]
        return left


def _bucket_links(rows: pd.DataFrame, ring: Ring) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected within each bucket; ``rows`` are sorted by bucket."""
    names = ["start", "key", "low", "high"]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[names].to_numpy()[1:] != rows[names].to_numpy()[:-1]).any(axis=1)
    at = np.flatnonzero(new)
    sizes = np.diff(np.append(at, len(rows)))
    bits, ids, starts = rows["fingerprint"].to_numpy().view(np.uint64), rows["id"].to_numpy(), rows["start"].to_numpy()
    found = []
    short = np.repeat(np.where(sizes <= SHORT_RUN, np.arange(len(at)), -1 - np.arange(len(at))), sizes)
    for step in range(1, min(SHORT_RUN, int(sizes.max(initial=1)))):
        i = np.flatnonzero((short[step:] == short[:-step]) & (short[step:] >= 0))
        i = i[ring.close(bits[i] ^ bits[i + step], starts[i])]
        found.append((ids[i], ids[i + step]))
    for first, size in zip(at[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        left = np.arange(first, first + size)
        while left.size:
            members, waiting, left = [left[0]], [left[0]], left[1:]
            while waiting and left.size:
                near = ring.close(bits[left] ^ bits[waiting.pop()], int(starts[first]))
                members.extend(left[near])
                waiting.extend(left[near])
                left = np.delete(left, near)
            group = ids[members]
            found.append((np.full(len(group), group.min()), group))
    return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in (list(zip(*found)) or ((), ())))


def near_links(nodes: DataFrame, ring: Ring) -> DataFrame:
    """Links (a, b) between ids of ``nodes`` (id, fingerprint; distinct fingerprints).

    They connect exactly the nodes that are connected by distances of at most
    ``ring.max_bits``, but leave out most links between nodes connected otherwise.
    """
    keyed = nodes.select("id", "fingerprint", F.explode(ring.keys(F.col("fingerprint"))).alias("k")).select(
        "id", "fingerprint", "k.start", "k.key")
    crowded = checkpointed(keyed.groupBy("start", "key").count().where(F.col("count") > BUCKET_ROWS)
                           .select("start", "key", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("tiles")))
    whole = keyed.withColumns({"low": F.lit(0), "high": F.lit(0)})
    if not crowded.isEmpty():
        side = counted_side(crowded)
        tile = F.pmod(F.hash("fingerprint"), F.col("tiles"))
        tiled = (keyed.join(side, ["start", "key"]).withColumn("tile", tile)
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
                 .select("id", "fingerprint", "start", "key", F.least("tile", "other").alias("low"),
                         F.greatest("tile", "other").alias("high")))
        whole = whole.join(side, ["start", "key"], "left_anti").select(*tiled.columns).union(tiled)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last bucket so far may go on in the next batch
        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            if not len(rows):
                continue
            last = rows[["start", "key", "low", "high"]].to_numpy()
            end = len(rows) - int(np.argmin(np.append((last[::-1] == last[-1]).all(axis=1), False)))
            a, b = _bucket_links(rows.iloc[:end], ring)
            held = rows.iloc[end:]
            yield pd.DataFrame({"a": a, "b": b})
        if held is not None and len(held):
            a, b = _bucket_links(held, ring)
            yield pd.DataFrame({"a": a, "b": b})

    bucket = ["start", "key", "low", "high"]
    return whole.repartition(*bucket).sortWithinPartitions(*bucket).mapInPandas(compare, "a long, b long").where("a <> b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 4,
                    max_bits: int = 4, segments: int = 6, equal: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs`` that has an id.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id that can be reached
    over links, the document's own included.  Texts without a word have the
    fingerprint zero.  More ``segments`` and ``equal`` ones give smaller buckets
    but more keys: 6 and 2 suit up to about a billion distinct fingerprints, 9
    and 4 more.  Ids are whole numbers.
    """
    ring = Ring(max_bits, segments, equal)
    prints = checkpointed(fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min("id").cast("long").alias("id")))
    joined = connected_components(near_links(nodes, ring)).withColumnRenamed("node", "id")
    groups = checkpointed(nodes.join(joined, "id", "left")
                          .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    All columns stay, and so do rows without an id.  Rows that share an id stay
    together if one of them represents a component.
    """
    found = near_duplicates(docs, id_col, text_col, **settings)
    gone = checkpointed(found.groupBy(F.col(id_col).alias("__id"))
                        .agg(F.max(F.col(id_col) == F.col("component_id")).alias("stays"))
                        .where("NOT stays").select("__id"))
    return docs.join(counted_side(gone), F.col(id_col) == gone["__id"], "left_anti")
