"""Positions of pattern matches, found by SQL functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "\x01"  # set around matches; in texts it counts as another character that no pattern matches
BLOCK = 128  # even, so that every block starts between two matches


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, end, kind, found) for the leftmost non-overlapping matches of ``pattern``.

    Positions are in characters from 0, the end exclusive.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit("\x02")), F.lit(f"({pattern})"), F.lit(f"{MARK}$1{MARK}"))
    empty = F.array().cast("array<struct<start: int, end: int, kind: string, found: string>>")

    def step(seen: Column, part: Column) -> Column:
        end = seen["at"] + F.char_length(part)
        span = F.struct(seen["at"].alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part.alias("found"))
        return F.struct(end.alias("at"), (~seen["inside"]).alias("inside"),
                        F.when(seen["inside"], F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    def in_blocks(parts: Column) -> Column:
        """Spans of each block of parts, and the block's length; what a step has gathered is copied by the next."""
        first = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK))
        start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), empty.alias("spans"))
        return F.transform(first, lambda i: F.aggregate(F.slice(parts, i, BLOCK), start, step))

    def joined(blocks: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        starts = F.aggregate(F.transform(blocks, lambda b: b["at"]), start, lambda seen, size: F.struct(
            (seen["at"] + size).alias("at"), F.concat(seen["starts"], F.array(seen["at"])).alias("starts")), lambda s: s["starts"])
        return F.flatten(F.zip_with(blocks, starts, lambda b, at: F.transform(b["spans"], lambda s: F.struct(
            (s["start"] + at).alias("start"), (s["end"] + at).alias("end"), s["kind"].alias("kind"), s["found"].alias("found")))))

    # Split at the marks, what lies between matches and the matches themselves take turns.
    return with_value(marked, lambda m: F.when(F.contains(m, F.lit(MARK)), with_value(
        F.split(m, MARK), lambda parts: with_value(in_blocks(parts), joined))).otherwise(empty))


def in_order(spans: Column, kinds: list[str]) -> Column:
    """``spans`` sorted by start, then by the place of their kind in ``kinds``."""
    place = lambda kind: F.array_position(F.array(*map(F.lit, kinds)), kind)
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place(s["kind"]).alias("place"), s["end"].alias("end"),
                                                  s["kind"].alias("kind"), s["found"].alias("found")))
    return F.array_sort(keyed)


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def with_overlaps(spans: Column, others: Column, kinds: list[str]) -> Column:
    """``spans`` with ``overlaps``: whether each shares a character with any of ``others``.

    ``others`` are in order, and those of one kind never overlap.  So for each
    kind a binary search finds the last one that could reach a span.
    """
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(31))))

    def searched(kind: str) -> Column:
        return with_value(F.filter(others, lambda o: o["kind"] == kind), lambda own: F.struct(
            own.alias("spans"), F.filter(steps, lambda step: step <= F.size(own)).alias("steps")))

    def meets(own: Column, s: Column) -> Column:
        further = lambda n, step: F.when(F.get(own["spans"], n + step - 1)["start"] < s["end"], n + step).otherwise(n)
        return F.aggregate(own["steps"], F.lit(0), further,
                           lambda n: F.coalesce(F.get(own["spans"], n - 1)["end"] > s["start"], F.lit(False)))

    def compared(by_kind: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            *(s[f].alias(f) for f in ("start", "end", "kind", "found")),
            F.exists(by_kind, lambda own: meets(own, s)).alias("overlaps")))

    return with_value(F.array(*map(searched, kinds)), compared)


def outside(spans: Column, others: Column, kinds: list[str]) -> Column:
    """The ``spans`` that overlap none of ``others``, as in :func:`with_overlaps`."""
    return F.filter(with_overlaps(spans, others, kinds), lambda s: ~s["overlaps"])


def with_context(text: Column, spans: Column, before: int = 24) -> Column:
    """``spans`` with the characters ``before`` each and the one ``after`` it.

    They are read from pieces of the text, as reaching a place in a long text takes a walk from its start.
    """
    def read(pieces: Column, start: Column, length: Column) -> Column:
        at = F.shiftright(start, 10)
        near = F.concat(*(F.coalesce(F.get(pieces, i), F.lit("")) for i in (at, at + 1)))
        return F.substring(near, start % 1024 + 1, length)

    def extended(pieces: Column, found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(
            *(s[f].alias(f) for f in ("start", "end", "kind", "found", "overlaps")),
            read(pieces, F.greatest(F.lit(0), s["start"] - before), F.least(F.lit(before), s["start"])).alias("before"),
            read(pieces, s["end"], F.lit(1)).alias("after")))

    cut = F.regexp_extract_all(text, F.lit("(?s).{1,1024}"), F.lit(0))
    return with_value(spans, lambda found: with_value(
        F.when(F.size(found) > 0, cut).otherwise(F.array().cast("array<string>")), lambda pieces: extended(pieces, found)))
