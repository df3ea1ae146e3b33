"""Which tokens of two tokenizers cover the same text, counted over a corpus.

Both tokenizers cut a text into tokens; where a token of either ends together,
a group of tokens ends.  Two tokens are linked if their bytes overlap.  Mostly a
group is one token of each with the same bytes.  Those pairs are known from the
vocabularies alone, so they are counted in one vector as long as the vocabulary;
only the other pairs are shuffled.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import work_dir, write_once

KNOWN_WORDS = 200_000  # aligned words that a task remembers; beyond that it starts afresh
WORDS_AT_ONCE = 1000
FREQUENT_PAIRS = 100_000  # at most so many pairs are frequent, and every task holds their counts
# No token of either kind crosses a space between these two characters.
BETWEEN_WORDS = re.compile(r"(?<=[^ ▁]) (?=\S)")
PLAIN_WORD = re.compile(r"\S(?:.*[^\s▁])?", re.DOTALL)


def byte_level_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible ones stand for themselves, the others follow 255."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Aligns texts word by word; ``byte_path`` is a byte-level vocabulary (A), ``piece_path`` one of sentence pieces (B)."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
        self.a.encode_special_tokens = True
        of, names = byte_level_characters(), sorted(self.a.get_vocab().items(), key=lambda x: x[1])
        self.a_bytes = [b""] * (names[-1][1] + 1)
        for token, i in names:
            self.a_bytes[i] = bytes(of.get(c, 0) for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        single = [self.b.is_byte(i) for i in range(len(pieces))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if one else p.replace("▁", " ").encode() for p, one in zip(pieces, single)]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("pieces must not go on behind a space")
        self.a_size, self.b_size = (np.array([len(t) for t in x], np.int64) for x in (self.a_bytes, self.b_bytes))
        by_bytes = {t: i for last in (True, False) for i, t in enumerate(self.b_bytes) if single[i] == last}
        self.same = np.array([by_bytes.get(t, -1) for t in self.a_bytes], np.int64)
        # The text of a token: followed by more of its side, or the last one of it in its group.
        self.shown = np.array([f"{i}{end}" for n, ends in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for end in ends
                               for i in range(n)], object)
        self.known: dict[str, tuple[str, bytes, int, int, int]] = {}

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """For " " + ``text``: ids of A and B, and where their tokens end; None if either does not give back its bytes."""
        a = np.array(self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, np.int64)
        b = np.array(self.b.encode(text), np.int64)
        whole = (" " + text).encode()
        for ids, table in ((a, self.a_bytes), (b, self.b_bytes)):
            if b"".join(map(table.__getitem__, ids.tolist())) != whole:
                return None
        return a, b, np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])

    def learn(self, words: list[str]) -> None:
        """Align words, many in one text."""
        plain, texts = [], []
        for w in words:
            if w.isalnum() or PLAIN_WORD.fullmatch(w):
                plain.append(w)
            else:
                texts.append([w])
        texts += [plain[i:i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
        while texts:
            some = texts.pop()
            found = self.align(" ".join(some))
            if found is None:
                if len(some) == 1:
                    self.known[some[0]] = ("", b"", 0, 0, -1)
                else:
                    texts += [some[:len(some) // 2], some[len(some) // 2:]]
                continue
            a, b, a_end, b_end = found
            ends = np.union1d(a_end, b_end)  # between two ends lie one token of A and one of B, which overlap
            links = a[np.searchsorted(a_end, ends)] << 32 | b[np.searchsorted(b_end, ends)]
            groups = np.intersect1d(a_end, b_end, assume_unique=True)
            shown = []
            for ids, end, first, n in ((a, a_end, 0, len(self.a_bytes)), (b, b_end, 2 * len(self.a_bytes), len(self.b_bytes))):
                shown.append((np.searchsorted(groups, end), self.shown[first + ids + n * np.isin(end, groups, assume_unique=True)]))
            order = np.argsort(np.concatenate([g for g, _ in shown]), kind="stable")
            tokens = np.concatenate([t for _, t in shown])[order].tolist()
            word_end = np.cumsum([1 + (len(w) if w.isascii() else len(w.encode())) for w in some])
            at = np.stack([np.searchsorted(x, word_end, "right") for x in (a_end, b_end, ends, groups)], 1)
            data, before = links.tobytes(), (0, 0, 0, 0)
            for w, now in zip(some, at.tolist()):
                n_a, n_b, _, n_groups = (y - x for x, y in zip(before, now))
                self.known[w] = ("".join(tokens[before[0] + before[1]:now[0] + now[1]]), data[8 * before[2]:8 * now[2]], n_a, n_b, n_groups)
                before = now

    def documents(self, texts: list[str | None]) -> dict[str, np.ndarray | list]:
        """Numbers of each text, and its distinct links (``of`` says whose) with how often it has them."""
        split = [BETWEEN_WORDS.split(t) if t else [] for t in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        words = pa.array(chain.from_iterable(split), pa.large_string()).dictionary_encode()
        names, places = words.dictionary.to_pylist(), words.indices.to_numpy().astype(np.int64)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn([w for w in names if w not in self.known])
        found = [self.known[w] for w in names]
        groups, data = [f[0] for f in found], [f[1] for f in found]
        n_links = np.fromiter(map(len, data), np.int64, len(data)) // 8
        numbers = np.column_stack([np.array([f[2:] for f in found], np.int64).reshape(-1, 3), n_links])
        owner = np.repeat(np.arange(len(texts)), sizes)
        fine = (np.bincount(owner, numbers[places, 2] < 0, len(texts)) == 0) & (sizes > 0)
        total = [np.where(fine, np.bincount(owner, n[places], len(texts)), 0).astype(np.int64) for n in numbers.T]
        cuts = np.concatenate(([0], np.cumsum(sizes))).tolist()
        order = places.tolist()
        digest = lambda i: hashlib.sha256("".join([groups[w] for w in order[cuts[i]:cuts[i + 1]]])[:-1].encode()).hexdigest()
        digests = [digest(i) if ok else "" for i, ok in enumerate(fine.tolist())]

        pairs, numbered = np.unique(np.frombuffer(b"".join(data), np.int64), return_inverse=True)
        held, times = np.unique((owner * max(1, len(names)) + places)[fine[owner]], return_counts=True)  # words of a text
        of, word = np.divmod(held, max(1, len(names)))
        n, starts = n_links[word], np.cumsum(n_links) - n_links
        link = numbered[np.arange(n.sum()) + np.repeat(starts[word] - np.cumsum(n) + n, n)]
        key = np.repeat(of, n) * max(1, len(pairs)) + link
        sort = np.argsort(key)
        key, times = key[sort], np.repeat(times, n)[sort]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        of, link = np.divmod(key[first], max(1, len(pairs)))
        return {"n_a": total[0], "n_b": total[1], "n_groups": total[2], "n_links": total[3], "groups_sha256": digests,
                "of": of, "pair": pairs[link], "times": np.add.reduceat(times, first) if len(first) else times}


def _lists(of: np.ndarray, values: np.ndarray, rows: int, kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=rows))))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def linked_documents(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each document with its numbers and links, and one for each task with ``counts``.

    ``same`` and ``same_times`` hold links between tokens of equal bytes, by their
    id in A; ``pairs`` (A's id in the upper half) and ``times`` the others.
    ``counts`` says, for every id of A, how many of the task's documents link it
    to the token of B with its bytes.
    """
    lists = {"same": ("int", pa.int32()), "same_times": ("int", pa.int32()), "pairs": ("long", pa.int64()), "times": ("int", pa.int32()),
             "counts": ("long", pa.int64())}
    schema = (f"row long, id {docs.schema[id_col].dataType.simpleString()}, {', '.join(f'{n} long' for n in NUMBERS)}, "
              f"groups_sha256 string, {', '.join(f'{n} array<{k}>' for n, (k, _) in lists.items())}")
    names = ["row", "id", *NUMBERS, "groups_sha256", *lists]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_path, piece_path)
        row, counts, id_type = TaskContext.get().partitionId() << 33, np.zeros(len(aligner.same), np.int64), pa.null()
        for part in chain.from_iterable((b.slice(i, 500) for i in range(0, len(b), 500)) for b in batches):
            found, n = aligner.documents(part["text"].to_pylist()), len(part)
            a, b = found["pair"] >> 32, found["pair"] & 0xFFFFFFFF
            same = aligner.same[a] == b
            counts += np.bincount(a[same], minlength=len(counts))
            columns = [_lists(found["of"][where], values[where], n, lists[name][1]) for name, where, values in (
                ("same", same, a), ("same_times", same, found["times"]), ("pairs", ~same, found["pair"]), ("times", ~same, found["times"]))]
            id_type = part["id"].type
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + n)), part["id"], *(pa.array(found[k], pa.int64()) for k in NUMBERS),
                pa.array(found["groups_sha256"], pa.string()), *columns, pa.nulls(n, pa.list_(pa.int64()))], names)
            row += n
        if counts.any():
            yield pa.RecordBatch.from_arrays([
                pa.array([-1], pa.int64()), pa.nulls(1, id_type), *[pa.nulls(1, pa.int64())] * 4, pa.nulls(1, pa.string()),
                *(pa.nulls(1, pa.list_(k)) for _, k in list(lists.values())[:-1]), pa.array([counts], pa.list_(pa.int64()))], names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(link, schema)


def align(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
          ) -> tuple[DataFrame, DataFrame]:
    """Two tables: documents with how well their tokens align, and linked pairs with the number of documents that hold them.

    Documents have their id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256``, ``n_best`` (links to the token of B that most documents
    link to their token of A, ties included) and ``count_sum`` (documents, summed
    over all links).  Pairs have ``a``, ``b``, ``documents`` and ``best``.

    A text that is null or empty, or that either tokenizer does not give back
    byte by byte, has no tokens: its numbers are 0 and its digest is empty.
    Every row of ``docs`` counts as a document, also if ids repeat.
    """
    spark = docs.sparkSession
    keep = lambda df, name: spark.read.parquet(write_once(df, work_dir(spark, f"corpus/{name}")))
    found = keep(linked_documents(docs, byte_path, piece_path, id_col, text_col), "token-links")
    rows = found.where("row >= 0").drop("counts")
    aligner = Aligner(byte_path, piece_path)
    same_counts, highest, b_of = np.zeros(len(aligner.same), np.int64), np.zeros(len(aligner.same), np.int64), aligner.same
    # Both of these have a row for each id of A at most.
    for r in found.where("row < 0").select(F.posexplode("counts").alias("a", "n")).groupBy("a").agg(F.sum("n").alias("n")).collect():
        same_counts[r["a"]] = r["n"]
    pair = F.col("pair")
    counted = keep(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "token-pairs")
    for r in counted.groupBy(F.shiftright(pair, 32).alias("a")).agg(F.max("documents").alias("n")).collect():
        highest[r["a"]] = r["n"]
    highest = np.maximum(highest, same_counts)
    tops = F.broadcast(spark.createDataFrame(
        [(int(a), int(b_of[a]), int(same_counts[a]), int(highest[a])) for a in np.flatnonzero(highest)], "a int, b int, same long, top long"))
    others = counted.withColumn("a", F.shiftright(pair, 32).cast("int")).join(tops.select("a", "top"), "a").select(
        "pair", "a", pair.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("b"), "documents", (F.col("documents") == F.col("top")).alias("best"))
    pairs = others.drop("pair").union(tops.where("same > 0").select("a", "b", "same", F.col("same") == F.col("top")))

    # Pairs above this share of all counts are few, whatever the corpus; only the rest is joined by shuffling.
    least = (counted.agg(F.sum("documents")).first()[0] or 0) / FREQUENT_PAIRS
    frequent = others.where(F.col("documents") > least).select("pair", "documents", "best").toPandas().sort_values("pair")
    keys, values, bests = (frequent[c].to_numpy(t) for c, t in (("pair", np.int64), ("documents", np.int64), ("best", bool)))
    same_best = same_counts == highest

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            n = len(part)
            flat = {c: part[c].flatten().to_numpy() for c in ("same", "same_times", "pairs", "times")}
            of_same, of_pair = (np.repeat(np.arange(n), np.diff(part[c].offsets.to_numpy())) for c in ("same", "pairs"))
            at = np.minimum(np.searchsorted(keys, flat["pairs"]), max(0, len(keys) - 1))
            here = keys[at] == flat["pairs"] if len(keys) else np.zeros(len(at), bool)
            add = lambda same, pair: pa.array((np.bincount(of_same, same * flat["same_times"], n) + np.bincount(
                of_pair[here], pair[at[here]] * flat["times"][here], n)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([
                part["row"], add(same_best[flat["same"]], bests), add(same_counts[flat["same"]], values),
                _lists(of_pair[~here], flat["pairs"][~here], n, pa.int64()), _lists(of_pair[~here], flat["times"][~here], n, pa.int32())],
                ["row", "n_best", "count_sum", "pairs", "times"])

    scored = keep(rows.select("row", "same", "same_times", "pairs", "times").mapInArrow(
        score, "row long, n_best long, count_sum long, pairs array<long>, times array<int>"), "token-scores")
    rare = scored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", "p.pairs", "p.times").join(
        others.where(F.col("documents") <= least), F.col("pairs") == pair)
    parts = scored.select("row", "n_best", "count_sum").union(rare.select(
        "row", F.when(F.col("best"), F.col("times")).otherwise(0).cast("long"), F.col("documents") * F.col("times")))
    sums = parts.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    result = rows.select("row", F.col("id").alias(id_col), *NUMBERS, "groups_sha256").join(sums, "row")
    return result.select(id_col, *NUMBERS, "n_best", "count_sum", "groups_sha256"), pairs
