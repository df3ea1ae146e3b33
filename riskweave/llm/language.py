"""Language identification with string kernels.

Two texts are as similar as the character n-grams of one to three letters that
both hold, each counted once (a blended-spectrum presence kernel).  A few texts
serve as Nystrom landmarks, and one ridge regression per language is fitted on
the similarities to them.  Texts are scored in batches by matrix products.
For training, executors turn each text into one bit per n-gram, so that a text
of any length takes a kilobyte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import class_sample

CELLS = 1 << 13  # n-grams are told apart by a hash of this range
UNKNOWN = "und"


def presence(texts: list[str]) -> np.ndarray:
    """A row per text, with a one for each n-gram that it holds, scaled to length one."""
    found = np.zeros((len(texts), CELLS), np.float32)
    for row, text in zip(found, texts):
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        h = np.uint32(2166136261) ^ codes
        for n in range(3):
            if n:
                h = h[:-1] * np.uint32(16777619) ^ codes[n:]
            row[(h * np.uint32(2654435769)) >> np.uint32(19)] = 1
    return found / np.sqrt(found.sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` turns n-gram presence into one value per language: landmarks and ridge solution in one matrix."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` and 0 for texts without a letter."""
        names, scores = [], np.zeros(len(texts))
        for first in range(0, len(texts), 256):
            part = texts[first:first + 256]
            values = presence(part) @ self.weights
            best = values.argmax(axis=1) if self.languages else np.zeros(len(part), int)
            for i, (text, b) in enumerate(zip(part, best)):
                known = bool(self.languages) and any(map(str.isalpha, text))
                names.append(self.languages[b] if known else UNKNOWN)
                scores[first + i] = np.clip(values[i, b], 0, 1) if known else 0
        return names, scores


def packed(texts: pd.Series) -> pd.Series:
    """Which n-grams each text holds, as the bits of a byte string."""
    return pd.Series([np.packbits(presence([t])[0] > 0).tobytes() for t in texts], dtype=object)


def unpacked(found: list[bytes]) -> np.ndarray:
    """The matrix of :func:`presence` for texts given as bits."""
    bits = np.unpackbits(np.frombuffer(b"".join(found), np.uint8).reshape(len(found), CELLS // 8), axis=1).astype(np.float32)
    return bits / np.sqrt(bits.sum(axis=1, keepdims=True))


def fit(found: list[bytes], languages: list[str], landmarks: int = 256, ridge: float = 1e-2, seed: int = 42) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on Nystrom features of texts given as bits."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((CELLS, 0), np.float32))
    marks = unpacked([found[i] for i in np.random.default_rng(seed).permutation(len(found))[:landmarks]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    used = values > 1e-6 * values.max()
    root = marks.T @ (vectors[:, used] / np.sqrt(values[used]))  # presence -> Nystrom features
    z = np.concatenate([unpacked(found[first:first + 256]) @ root for first in range(0, len(found), 256)])
    y = np.array(languages)[:, None] == np.array(names)
    even = np.sqrt(1 / y.sum(axis=0))[y.argmax(axis=1)][:, None]  # rare languages count as much as common ones
    a, b = z * even, y * even
    solved = np.linalg.solve(a.T @ a + ridge / len(names) * np.eye(z.shape[1]), a.T @ b)
    return LanguageModel(names, (root @ solved).astype(np.float32))


def train(docs: DataFrame, *, key_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = 1000, seed: int = 42) -> LanguageModel:
    """Fit on a bounded sample: about ``per_language`` whole texts of each language, whatever their length."""
    rows = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("key").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    bits = F.pandas_udf(packed, "binary")
    sample = class_sample(rows, "lang", "key", per_language, seed).select("key", "lang", bits("text").alias("found"))
    sample = sample.toPandas().sort_values(["key", "found"])
    return fit([bytes(f) for f in sample["found"]], sample["lang"].tolist(), seed=seed)


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1); ``und`` and 0 if the text is null or has no letter."""

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(["" if t is None else t for t in texts])
        return pd.DataFrame({"lang": names, "score": scores})

    return of(text)
