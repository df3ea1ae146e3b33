"""Spelling variants: words one edit apart, grouped under the form that is far more frequent.

A word is held against a sorted list.  Of the edit matrix only the three cells
around the diagonal can stay within one edit.  Words that share a prefix share its
rows, so these are computed once for each prefix, letter by letter and for many
words at a time; how much neighbours in the list have in common says where a
prefix ends.  Everything that begins with a prefix more than one edit away is skipped.

Words one edit apart share their first half or their last half.  So the list is
cut by first halves, and a second list of reversed words by last halves: no word
is held against more than those that share a half with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.session import checkpointed

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = r"[A-Za-zÀ-ÿ]+"
FAR = 2  # stands for two edits and more
TILE = 4096  # words of a longer list are taken by turns, in tasks of their own


def words(text: Column) -> Column:
    """Array of the runs of Latin letters in a text, with A to Z in lower case; none for a null text."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower()), F.lit(WORD), F.lit(0))


def one_edit_pairs(words: list[str], first: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(asked, listed) rows of words exactly one insertion, deletion or replacement apart.

    ``words`` holds many lists, one behind another, each sorted and without
    repeats; ``first`` is the row at which a word's list begins.  Words of one
    list are held against each other, for the rows in ``asked``.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.append(np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32), 0).astype(np.int64) + 1
    start = np.cumsum(size) - size

    def letter(row: np.ndarray, at: int) -> np.ndarray:
        """The letter at a place of each word; 0 before and behind it."""
        return np.where((at >= 0) & (at < size[row]), letters[np.minimum(start[row] + max(at, 0), len(letters) - 1)], 0)

    shared = np.where(first == np.arange(len(words)), -1, 0)  # letters in common with the word before
    same, depth = np.flatnonzero(shared == 0), 0
    while same.size:
        here = letter(same, depth)
        same, depth = same[(here == letter(same - 1, depth)) & (here > 0)], depth + 1
        shared[same] += 1

    # A prefix is known by the first word that has it.  edits: from the first depth - 1, depth and depth + 1 letters of the asked word.
    who, prefix, edits, depth, found = asked, first[asked], np.tile(np.array([FAR, 0, 1], np.int8), (len(asked), 1)), 0, []
    while who.size:
        place = size[who] - depth + 1
        whole = np.flatnonzero((size[prefix] == depth) & (place >= 0) & (place <= 2))
        whole = whole[edits[whole, place[whole]] == 1]
        found.append((who[whole], prefix[whole]))
        ends = np.append(np.flatnonzero(shared < depth), len(words))
        longer = np.flatnonzero((shared <= depth) & (size > depth))  # prefixes with one more letter
        low = np.searchsorted(longer, prefix)
        n = np.searchsorted(longer, ends[np.searchsorted(ends, prefix, "right")]) - low
        of = np.repeat(np.arange(len(who)), n)
        prefix = longer[np.arange(len(of)) + np.repeat(low - np.cumsum(n) + n, n)]
        who, before, code = who[of], edits[of], letter(prefix, depth)
        edits = np.stack([before[:, j] + (letter(who, depth - 1 + j) != code) for j in range(3)], 1)  # equal or replaced
        edits[:, :2] = np.minimum(edits[:, :2], before[:, 1:] + 1)  # one letter more in the listed word
        for j in (1, 2):  # one letter more in the asked word
            edits[:, j] = np.minimum(edits[:, j], edits[:, j - 1] + 1)
        edits[np.arange(depth, depth + 3) > size[who, None]] = FAR
        near = np.flatnonzero((edits < FAR).any(axis=1))  # all that begins with the other prefixes is skipped
        who, prefix, edits, depth = who[near], prefix[near], edits[near], depth + 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (asked, asked)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near) for all words of ``vocabulary`` (``word``, distinct) that are exactly one edit apart, in both directions."""
    n = F.char_length("word")
    # The longer word of a pair has ``longer`` letters; an edit leaves its first or its last half as it is.
    longer = vocabulary.select("word", F.explode(F.array(n, n + 1)).alias("longer"))
    half = F.floor((F.col("longer") - 1) / 2).cast("int")
    sides = longer.select("longer", half.alias("half"), F.explode(F.array(
        F.struct(F.lit(False).alias("reversed"), F.col("word").alias("w")), F.struct(F.lit(True).alias("reversed"), F.reverse("word").alias("w")))).alias("s"))
    keyed = checkpointed(sides.select("longer", "s.reversed", F.expr("left(s.w, half)").alias("beginning"),
                                      F.expr("substring(s.w, half + 1)").alias("rest")))
    group = ["longer", "reversed", "beginning"]
    crowded = keyed.groupBy(*group).count().where(F.col("count") > TILE).select(*group, F.ceil(F.col("count") / TILE).alias("turns"))
    # In a long list every word stands in all turns but asks in one.
    turned = keyed.join(crowded, group, "left").withColumn("turns", F.coalesce("turns", F.lit(1).cast("long"))).select(
        *group, "rest", F.pmod(F.xxhash64("rest"), "turns").alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn"))
    lists = [*group, "turn"]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last list so far may go on in the next batch
        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            if len(rows):
                new = np.flatnonzero((rows[lists] != rows[lists].shift()).any(axis=1))
                held = rows.iloc[new[-1]:]
                yield from pairs(rows.iloc[:new[-1]], new[:-1])
        if held is not None:
            yield from pairs(held, np.zeros(1, np.int64))

    def pairs(rows: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        """Pairs of all the lists in ``rows`` that begin at ``starts``."""
        sizes = np.diff(np.append(starts, len(rows)))
        first, many = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        rest, beginning, backwards = (rows[c].to_numpy() for c in ("rest", "beginning", "reversed"))
        letters = rows["longer"].to_numpy() - (rows["longer"].to_numpy() - 1) // 2  # of the longer word's rest
        asked = np.flatnonzero((rows["own"] == rows["turn"]).to_numpy() & (many > 1))
        work = np.cumsum(np.minimum(many[asked], 2048)) // 1_000_000
        for some in np.split(asked, np.flatnonzero(np.diff(work)) + 1) if len(asked) else []:
            # Only the lists of these words are needed.
            a, b = first[some[0]], first[some[-1]] + many[some[-1]]
            i, j = (x + a for x in one_edit_pairs(rest[a:b].tolist(), first[a:b] - a, some - a))
            found = []
            for i, j in zip(i.tolist(), j.tolist()):
                u, v = rest[i], rest[j]
                if max(len(u), len(v)) != letters[i]:
                    continue
                u, v = beginning[i] + u, beginning[i] + v
                if backwards[i]:
                    u, v, half = u[::-1], v[::-1], len(beginning[i])
                    if u[:half] == v[:half]:  # the list of first halves has this pair
                        continue
                found.append((u, v))
            yield pd.DataFrame(found, columns=["word", "near"], dtype=object)

    return turned.repartition(*lists).sortWithinPartitions(*lists, "rest").mapInPandas(walk, "word string, near string")


def variants(running: DataFrame, word_col: str = "word", *, least_letters: int = 7, least_count: int = 2, factor: int = 10) -> DataFrame:
    """Words with the form they are probably a misspelling of.

    ``running`` has a row for each occurrence of a word.  Words of at least
    ``least_letters`` letters that occur ``least_count`` times or more are
    returned with ``n`` (occurrences), ``n_near`` (words one edit away),
    ``form`` (the most frequent of those, ties to the first in code-point order,
    if it is ``factor`` times as frequent; else null), ``form_n`` and ``root``
    (where forms of forms end; the word itself without one).  Null words are
    left out.  With ``factor`` above 1 forms cannot go round in circles.
    """
    if factor <= 1 or least_letters < 3:
        raise ValueError("a form must be more frequent than its variant, and words need three letters")
    counted = checkpointed(running.where(F.char_length(word_col) >= least_letters).groupBy(F.col(word_col).alias("word"))
                           .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    near = near_words(counted.select("word")).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The first in code-point order among the most frequent is the least of (-n, word).
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.max("near_n").alias("top"), first.alias("first"))
    joined = counted.join(best, "word", "left")
    real = F.col("top") >= factor * F.col("n")
    found = checkpointed(joined.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                       F.when(real, F.col("first.near")).alias("form"), F.when(real, F.col("top")).alias("form_n")))
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # every pass doubles how far a root lies ahead
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                      F.col("next").isNotNull().alias("moved")))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
