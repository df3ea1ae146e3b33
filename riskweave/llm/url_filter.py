"""URL filter: host and path rules, and a character language-model ratio for the rest.

Two smoothed Markov models of variable order are trained on the URLs that the
rules accept and reject.  A URL without a rule is blocked if the second model
explains it better than the first, per character, by more than a calibrated
margin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.session import checkpointed

ORDERS = 6  # contexts of 0 to 5 characters
BITS = 16  # counts of each order lie in 2 ** BITS cells, addressed by hash
PRIOR = 2.0  # weight of the next shorter context's estimate


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Name of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.lit(r.name)).otherwise(found)
    return found


def _grams(urls: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """URL of each character, and the cells of its context and of context and character, for each order."""
    texts = [f"{'^' * (ORDERS - 1)}{u}$" for u in urls]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.flatnonzero(place >= ORDERS - 1)
    cell = lambda h: ((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)
    context, cells = np.zeros(len(at), np.uint64), []
    for order in range(ORDERS):
        if order:
            context = context + (codes[at - order] + np.uint64(1)) * np.uint64(pow(1_000_003, order, 1 << 64))
        cells.append((cell(context), cell(context * np.uint64(31) + codes[at] + np.uint64(7))))
    return owner[at], cells


@dataclass(frozen=True)
class MarkovModel:
    """Character counts after contexts of several lengths: for each order, of the contexts and of context and character."""

    counts: np.ndarray

    def log_chances(self, cells: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Log-probability of each character, shorter contexts smoothing longer ones."""
        p = np.full(len(cells[0][0]), 1 / 128)
        for (context, both), (of_context, of_both) in zip(cells, self.counts):
            p = (np.minimum(of_both[both], of_context[context]) + PRIOR * p) / (of_context[context] + PRIOR)
        return np.log(p)


@dataclass(frozen=True)
class UrlModel:
    accepted: MarkovModel
    rejected: MarkovModel
    margin: float = 0.0

    def difference(self, urls: list[str]) -> np.ndarray:
        """Mean log-likelihood ratio per character, higher for URLs like the rejected ones."""
        owner, cells = _grams(urls)
        ratio = self.rejected.log_chances(cells) - self.accepted.log_chances(cells)
        return np.bincount(owner, ratio, len(urls)) / np.bincount(owner, minlength=len(urls))


def _cell_counts(urls: DataFrame) -> np.ndarray:
    """How often each cell occurs in all accepted and in all rejected URLs (``__url``, ``rejected``), counted where they lie."""
    shape = (2, ORDERS, 2, 1 << BITS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape, np.int64)
        for rows in batches:
            for kind, some in rows.groupby("rejected")["__url"]:
                for order, pair in enumerate(_grams(some.tolist())[1]):
                    for which, cells in enumerate(pair):
                        total[int(kind), order, which] += np.bincount(cells, minlength=1 << BITS)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"cell": at, "n": total.ravel()[at]})

    found = urls.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(np.prod(shape), np.float32)
    total[found["cell"].to_numpy()] = found["n"].to_numpy()  # at most 1.6 million cells
    return total.reshape(shape)


def fit(urls: DataFrame, false_alarms: float = 0.01) -> UrlModel | None:
    """Models of four fifths of the distinct URLs, with the margin that blocks ``false_alarms`` of the other accepted ones.

    None without URLs of both kinds: there is nothing to compare then.
    """
    urls = checkpointed(urls.distinct().withColumn("kept", F.pmod(F.xxhash64("__url"), F.lit(5)) == 0))
    counts = _cell_counts(urls.where("NOT kept"))
    if not counts.any(axis=(1, 2, 3)).all():
        return None
    model = UrlModel(*map(MarkovModel, counts))
    held = urls.where("kept AND NOT rejected").select(_ratio(model)("__url").alias("ratio"))
    margin = held.agg(F.percentile_approx("ratio", 1 - false_alarms, 10_000)).first()[0]
    return UrlModel(model.accepted, model.rejected, max(0.0, margin or 0.0))


def _ratio(model: UrlModel | None):
    @F.pandas_udf("double")
    def ratio(urls: pd.Series) -> pd.Series:
        return pd.Series(model.difference(urls.tolist()) if model and len(urls) else np.full(len(urls), -1.0))

    return ratio


def judge(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, ratio) of every page; ``ratio`` is null where a rule decides.

    The models are fitted on all URLs that rules accept and all that they reject.  A URL that is null or has no ``://`` has neither host
    nor path and is judged by the models like any other.  If rules decide only
    one way, or never, other URLs are allowed.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col), F.coalesce(url, F.lit("")).alias("__url"), host_of(url).alias("host"),
                        path_of(url).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for r in rules:
        by_rule = F.when(F.col("rule") == r.name, F.lit(r.verdict)).otherwise(by_rule)
    rows = rows.withColumn("by_rule", by_rule)
    model = fit(rows.where("by_rule IS NOT NULL").select("__url", (F.col("by_rule") == "block").alias("rejected")))
    open_rows = rows.where("by_rule IS NULL").withColumn("ratio", _ratio(model)("__url"))
    margin = model.margin if model else 0.0
    by_model = F.when(F.col("ratio") > margin, "block").otherwise("allow")
    names = [id_col, "host", "path", "rule"]
    return open_rows.select(*names, by_model.alias("verdict"), "ratio").union(
        rows.where("by_rule IS NOT NULL").select(*names, F.col("by_rule").alias("verdict"), F.lit(None).cast("double")))
