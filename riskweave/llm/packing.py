"""Packing tokenised documents into training sequences by vector best-fit.

A sequence has room for so many tokens, documents and units of attention cost
(the sum of squared piece lengths).  Pieces are placed from long to short, each
in the open sequence that it leaves fullest, over all three capacities.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import checkpointed

CACHED_WORDS = 200_000  # words that a task remembers, some 40 MB
BATCH_TEXTS = 3000
BATCH_BYTES = 8_000_000
# Letters that stay one letter when they are normalised and lower-cased ('\u0130' does not).
LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c.lower().isalpha() and unicodedata.normalize("NFC", c) == c)
LATIN_WORD = re.compile(f"[{LETTERS}]+")
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
# Byte-level vocabularies spell each byte as a printable character; those that are none come after the 256 others.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(PRINTABLE))) if b != 32}
GROUP_PIECES = 16_384  # pieces that are packed together; at most one sequence in thousands stays half empty


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold, and how much each capacity counts in the choice of a sequence."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 ** 2
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)

    def __post_init__(self) -> None:
        if self.documents < 1 or self.attention < self.tokens ** 2:
            raise ValueError("a sequence must have room for one piece of full length")


class WordTokenizer:
    """Token ids by a tokenizer that ignores case and never joins text across white space.

    A batch of texts is split into words, and only its distinct words are looked
    up or encoded.  Words of Latin letters, with or without punctuation behind,
    are normalised here, many at a time, and go straight to the tokenizer's model,
    if it is found to give the tokenizer's ids for them.  Other letters can count as
    several words once they are normalised, so the tokenizer gets words with them.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.model = self.tokenizer.model
        probe = ["Plain", "ÜBER-", "naïve.,", "it", "\u017dluť!?'"]
        self.by_model = self._plain_words(probe) == dict(zip(probe, self._encode(probe)))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of those ``words`` that are Latin letters with or without punctuation behind."""
        plain, letters, marks = [], [], []
        for w in words:
            start = w.rstrip(MARKS)
            if start.isalpha() and (start.isascii() or LATIN_WORD.fullmatch(start)):
                plain.append(w)
                letters.append(start)
                marks.append(w[len(start):])
        behind = [m for m in set(marks) if m]
        spelt = " ".join(letters + behind).lower().encode().decode("latin-1").translate(BYTE_LETTERS).split(" ")
        tokenize, ids, ends = self.model.tokenize, [], [0]
        for text in spelt if plain else []:
            ids += [t.id for t in tokenize(text)]
            ends.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        parts = [data[a:b] for a, b in zip(ends, ends[1:])]
        after = {"": b"", **dict(zip(behind, parts[len(plain):]))}
        return {w: part + after[m] if m else part for w, part, m in zip(plain, parts, marks)}

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        found = self._plain_words(words) if self.by_model else {}
        other = [w for w in words if w not in found]
        for i in range(0, len(other), 1000):
            found.update(zip(other[i:i + 1000], self._encode(other[i:i + 1000])))
        return found

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        sizes, first = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()), 0
        while first < len(texts):
            before = sizes[first - 1] if first else 0
            last = min(first + BATCH_TEXTS, max(first + 1, int(np.searchsorted(sizes, before + BATCH_BYTES))))
            yield from self._ids(texts[first:last])
            first = last

    def _ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        words = pc.dictionary_encode(split.flatten())
        places, bounds = words.indices.to_numpy(), split.offsets.to_numpy() - split.offsets[0].as_py()
        distinct = [w.lower() if w.isascii() else w for w in words.dictionary.to_pylist()]
        new = self._encode_words(list({w for w in distinct if w not in self.known}))
        if len(self.known) < CACHED_WORDS:  # the words seen first are the most frequent
            self.known |= new
        found = [new[w] if w in new else self.known[w] for w in distinct]
        sizes, store = np.fromiter(map(len, found), np.int64, len(found)) // 4, np.frombuffer(b"".join(found), "<u4")
        starts = np.cumsum(sizes) - sizes
        for first in range(0, len(texts), 100):  # lay out the ids word by word
            cuts = bounds[first:first + 101]
            here = places[cuts[0]:cuts[-1]]
            ends = np.concatenate(([0], np.cumsum(sizes[here])))
            ids = store[np.arange(ends[-1]) + np.repeat(starts[here] - ends[:-1], sizes[here])]
            at = ends[cuts - cuts[0]]
            yield from (ids[a:b] for a, b in zip(at[:-1], at[1:]))


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", *,
                     piece_tokens: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32`` and, with ``keep_ids``, ``token_ids``.

    A document is its tokens and then ``end_id``; only one longer than
    ``piece_tokens`` is cut.  A null text counts as empty.
    """
    names = ["row", "piece", "start", "length", "ids_crc32"] + ["token_ids"] * keep_ids
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * keep_ids
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", token_ids binary" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)  # it goes with the task, and so do the words it knows
        for rows in batches:
            found = []
            for row, ids in enumerate(tokenizer.ids(rows["text"])):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                for n, at in enumerate(range(0, len(ids), 4 * piece_tokens)):
                    part = ids[at:at + 4 * piece_tokens]
                    found.append((row, n, at // 4, len(part) // 4, zlib.crc32(part), *([part] if keep_ids else [])))
            columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)] if found else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([rows["id"].take(columns[0]), *columns[1:]], ["id", *names[1:]])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, schema).withColumnRenamed("id", id_col)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` are in descending order.

    Of the sequences with room under every capacity, the one is taken whose
    weighted residual norm is smallest afterwards; ties go to the oldest.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    scale = np.array(capacity.weights) / full ** 2
    left, numbers = np.empty((0, 3)), np.empty(0, np.int64)
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    room, names, n = np.zeros((1024, 3)), np.zeros(1024, np.int64), 0  # the open sequences are the first n rows
    shortest = int(lengths.min(initial=capacity.tokens))
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1, length * length], float)
        after = room[:n] - need
        fits = np.flatnonzero((after >= 0).all(axis=1))
        if fits.size:
            at = fits[np.argmin((after[fits] ** 2 * scale).sum(axis=1))]
            offset[i] = capacity.tokens - room[at, 0]
            room[at] -= need
        else:
            if n == len(room):
                room, names = np.concatenate([room, np.zeros_like(room)]), np.concatenate([names, np.zeros_like(names)])
            at, offset[i] = n, 0
            room[n], names[n], n, used = full - need, used, n + 1, used + 1
        sequence[i] = names[at]
        if room[at, 0] < shortest or room[at, 1] < 1:  # closed: nothing fits any more
            n -= 1
            room[at], names[at] = room[n], names[n]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), length_col: str = "length") -> DataFrame:
    """``pieces`` with the columns ``sequence_id`` and ``offset``; no length exceeds the token capacity.

    Pieces are dealt into groups of about :data:`GROUP_PIECES`, and each group is
    packed by itself.  Repeated rows are packed one by one.
    """
    pieces = checkpointed(pieces.withColumn("__row", F.monotonically_increasing_id()))
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "__row")

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([length_col, "__row"], ascending=[False, True], ignore_index=True)
        sequence, offset = best_fit(rows[length_col].to_numpy(), capacity)
        return rows.drop(columns=["__row", "__group"]).assign(sequence_id=sequence * groups + key[0], offset=offset)

    return pieces.withColumn("__group", F.pmod(F.xxhash64("__row"), F.lit(groups))).groupBy("__group").applyInPandas(
        place, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, token_ids, lengths) of pieces that were packed with their ``token_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "token_ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.aggregate("p", F.lit(b""), lambda ids, p: F.concat(ids, p["token_ids"])).alias("token_ids"),
        F.col("p.length").alias("lengths"))
