"""Toxicity by multiple-instance learning.

Only documents are labelled, but it takes one sentence to make a document
toxic.  Every sentence gets a logistic score, a document's score is the noisy-or
of its sentences, and both are trained together from the document labels.  The
sentence scores then show where the offending text is.  A sentence's logit falls
with the logarithm of the number of sentences around it, by a learnt amount, or
length alone would make a document toxic.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import class_sample, hash_unit
from riskweave.session import checkpointed

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 200_000


def word_features(word: str) -> set[str]:
    """The word itself and its beginnings, which inflected forms share."""
    return {f"{word}$", word[:4], word[:5], word[:6]}


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights and the bias of a sentence's logit, which loses ``damping`` times the log of the text's sentences."""

    weights: dict[str, float]
    bias: float
    damping: float = 1.0


def fit(texts: list[str], toxic: list[int], *, max_features: int = 4096, min_documents: int = 5, steps: int = 300,
        rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Train on labelled documents.  Without both labels the model scores every text near 0 or near 1.

    Features are those whose document frequency differs most between the labels.
    """
    y = np.array(toxic, bool)
    if not y.any() or y.all():
        return ToxicityModel({}, 10.0 if y.any() else -20.0)
    numbers, words, sizes, owner = {}, array("i"), array("i"), array("i")
    features, seen = [], (Counter(), Counter())
    for d, text in enumerate(texts):
        first = len(words)
        for sentence in SENTENCE.findall(text.lower()) or [""]:
            found = dict.fromkeys(WORD.findall(sentence))
            for w in found:
                if w not in numbers:
                    numbers[w] = len(numbers)
                    features.append(word_features(w))
            words.extend(map(numbers.__getitem__, found))
            sizes.append(len(found))
            owner.append(d)
        seen[int(y[d])].update(set().union(*(features[w] for w in set(words[first:]))))
    shares = {f: (seen[1][f] + 0.5) / (y.sum() + 1) / ((seen[0][f] + 0.5) / ((~y).sum() + 1))
              for f in seen[0] | seen[1] if seen[0][f] + seen[1][f] >= min_documents}
    gain = lambda f: -abs(np.log(shares[f])) * np.sqrt(seen[0][f] + seen[1][f])
    index = {f: i for i, f in enumerate(sorted(shares, key=lambda f: (gain(f), f))[:max_features])}
    # Sentences refer to words and words to features, which takes far less room than sentences with features.
    pairs = [(w, index[f]) for w, found in enumerate(features) for f in sorted(found) if f in index]
    holder, feature = np.array(pairs, np.int64).reshape(-1, 2).T
    words, owner = np.array(words, np.int64), np.array(owner, np.int64)
    row = np.repeat(np.arange(len(owner)), sizes)
    length = np.log(np.bincount(owner, minlength=len(y)))[owner]
    w = np.zeros(len(index) + 2)  # the last two are the bias and the damping
    w[-2] = -5.0
    first, second = np.zeros_like(w), np.zeros_like(w)
    # Long clean documents have many chances of a false alarm, so those weigh more than misses.
    balance = np.where(y, 0.2 / y.sum(), 0.8 / (~y).sum())
    for step in range(1, steps + 1):
        z = w[-2] - w[-1] * length + np.bincount(row, np.bincount(holder, w[feature], len(features))[words], len(owner))
        total = np.bincount(owner, np.logaddexp(0, z), len(y))  # -log of the chance that no sentence is toxic
        pull = np.where(y, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0) * balance
        slope = pull[owner] / (1 + np.exp(-z))
        grad = np.append(np.bincount(feature, np.bincount(words, slope[row], len(features))[holder], len(index)),
                         [slope.sum(), -slope @ length])
        grad[:-2] += decay * w[:-2]
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel({f: float(w[i]) for f, i in index.items() if abs(w[i]) > 1e-3}, float(w[-2]), float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          per_class: int = 4000, max_bytes: int = 16_000_000, seed: int = 42) -> ToxicityModel:
    """Fit on a bounded sample: about ``per_class`` labelled rows of each label, or fewer if their texts exceed ``max_bytes``.

    Texts of every length have the same chance to be in it.  Rows of ``labels`` without an id or a label are not used.
    """
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("toxic")).where(
        "__id IS NOT NULL AND toxic IN (0, 1)")
    picked = F.broadcast(class_sample(known, "toxic", "__id", per_class, seed))
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = checkpointed(docs.select(F.col(id_col).alias("__id"), text.alias("text")).join(picked, "__id"))
    rate = F.lit(1.0)
    for r in found.groupBy("toxic").agg(F.sum(F.octet_length("text")).alias("bytes")).collect():
        rate = F.when(F.col("toxic") == r["toxic"], F.lit(max_bytes / max(r["bytes"], 1))).otherwise(rate)
    rows = found.where(hash_unit(seed + 1, "__id") < rate).toPandas().sort_values(["__id", "text"])
    return fit(rows["text"].tolist(), rows["toxic"].tolist())


def scorer(model: ToxicityModel, report_above: float = 0.5) -> Callable[[str | None], tuple[float, list[tuple[int, int, float]]]]:
    """A function that gives a text's score, and start, end and score of each offending sentence."""
    weights, known = model.weights, {}

    def weight(word: str) -> float:
        if len(known) >= CACHED_WORDS:
            known.clear()
        known[word] = w = sum(weights.get(f, 0.0) for f in word_features(word))
        return w

    def score(text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        sums, places = array("d"), array("q")
        low = (text or "").lower()
        if len(low) != len(text or ""):  # a few letters get longer in lower case, which would shift positions
            low = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
        for m in SENTENCE.finditer(low):
            z = 0.0
            for word in set(WORD.findall(m[0])):
                w = known.get(word)
                z += weight(word) if w is None else w
            sums.append(z)
            places.extend(m.span())
        if not sums:
            return 0.0, []
        z = np.array(sums)
        here = np.logaddexp(0, z + model.bias - model.damping * np.log(len(z)))
        chance = -np.expm1(-here)
        offending = np.flatnonzero((chance >= report_above) & (z != 0))
        return float(-np.expm1(-here.sum())), [(places[2 * i], places[2 * i + 1], float(chance[i])) for i in offending]

    return score


def toxicity(text: Column, model: ToxicityModel, report_above: float = 0.5) -> Column:
    """Struct of ``score`` (0 to 1) and ``sentences``: start, end and score of each offending sentence.

    A null text counts as empty; a text without a sentence scores 0.  Positions are in characters.
    """
    score = scorer(model, report_above)

    @F.pandas_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([score(t) for t in texts], columns=["score", "sentences"])

    return of(text)
