"""Personal data: strict patterns, and boosted trees over looser candidates.

Strict patterns with checks (Luhn sums, address parts, digit counts) always
count.  High-recall generators also propose spans that only resemble personal
data.  Gradient-boosted trees learn, from format and context, to tell strict
matches from candidates that are plainly something else; the other candidates
may be personal data in a loose form, so they have no label.  The trees do not see
the marks that set strict forms apart.  A calibrated threshold then selects
further spans.  Everything on the way is DataFrame code, and the
trees become one SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import hash_unit
from riskweave.llm.spans import in_order, match_spans, outside, with_context, with_overlaps
from riskweave.session import checkpointed

KINDS = ["email", "ip", "card", "phone"]
# A match of a run of characters starts where the run does or where the last match
# ended; saying so keeps the search linear on long runs without a match.  Repeated
# groups never give back what they matched, or long texts would exhaust the stack.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++",
    "number": r"[+(]?[0-9](?:[\x20().:/-]{0,2}[0-9]){6,}+",
}
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CONTEXT = {"email": "mail|contact|write", "ip": r"\bip\b|address|host|server", "card": "card|visa|credit|pay",
           "phone": "phone|call|tel|mobile|fax"}

OTHER = r"\b(?:order|invoice|item|serial|isbn|issn|version|page|date|total|price)\b"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn checksum."""
    def value(d: Column, i: Column) -> Column:
        twice = d.cast("int") * (1 + i % 2)
        return twice - F.when(twice > 9, 9).otherwise(0)

    each = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), value)
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def base_spans(text: Column) -> Column:
    """Strict matches of every kind, in order."""
    number = lambda s: F.char_length(_digits(s["found"]))
    checks = {"email": None, "ip": lambda s: s["found"].rlike(rf"^{PART}(?:\.{PART}){{3}}$"),
              "card": lambda s: F.when(number(s).between(12, 19), luhn(_digits(s["found"]))).otherwise(False),
              "phone": lambda s: number(s).between(9, 15)}
    return in_order(F.concat(*(F.filter(match_spans(text, BASE[k], k), check) if check else match_spans(text, BASE[k], k)
                               for k, check in checks.items())), KINDS)


def _unmarked(found: Column) -> Column:
    """A candidate without its plus sign, and with the usual marks for a spelt-out "at" or "dot"."""
    at = F.regexp_replace(F.regexp_replace(found, r"^\+", ""), r"\x20?(?:@|[(\[]at[)\]])\x20?", "@")
    return F.regexp_replace(at, r"\x20?(?:\.|[(\[]dot[)\]])\x20?", ".")


def misshapen(span: Column) -> Column:
    """Whether a candidate has the format of no kind of personal data."""
    digits = _digits(span["found"])
    n = F.char_length(digits)
    number = ~n.between(9, 15) & ~F.when(n.between(12, 19), luhn(digits)).otherwise(False)
    return F.when(span["kind"] == "number", number).otherwise(~_unmarked(span["found"]).rlike(r"\.[A-Za-z]{2,}$"))


def features(span: Column) -> dict[str, Column]:
    """Format and context of a candidate of :func:`with_context`, as numbers."""
    found = _unmarked(span["found"])
    count = lambda chars: F.char_length(found) - F.char_length(F.regexp_replace(found, f"[{chars}]", ""))
    before, after = F.lower(span["before"]), span["after"]
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return {"length": F.char_length(found).cast("double"), "digits": count("0-9").cast("double"),
            "letters": count("A-Za-z").cast("double"), "dots": count(".").cast("double"),
            "dashes": count("-").cast("double"), "spaces": count(" ").cast("double"), "slashes": count("/:").cast("double"),
            "brackets": count("()").cast("double"), "joined": flag(before.rlike(r"[a-z0-9_.-]$")), "goes_on": flag(after.rlike("[A-Za-z0-9_]")),
            **{f"says_{k}": flag(before.rlike(words)) for k, words in CONTEXT.items()},
            "says_other": flag(before.rlike(OTHER))}


FEATURES = ["length", "digits", "letters", "dots", "dashes", "spaces", "slashes", "brackets", "joined", "goes_on",
            *(f"says_{k}" for k in CONTEXT), "says_other"]


def candidates(text: Column) -> Column:
    return F.concat(*(match_spans(text, p, k) for k, p in LOOSE.items()))


@dataclass(frozen=True)
class CandidateModel:
    """Boosted trees as nested (feature, threshold, left, right) tuples with their weights, and the threshold."""

    trees: tuple = ()
    threshold: float = 2.0

    def margin(self, values: Column) -> Column:
        """The trees' weighted sum for a struct of features."""
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            name, split, low, high = node
            return F.when(values[name] <= split, value(low)).otherwise(value(high))

        return sum((F.lit(w) * value(t) for w, t in self.trees), F.lit(0.0))


def _nodes(node) -> tuple | float:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return FEATURES[split.featureIndex()], float(split.threshold()), _nodes(node.leftChild()), _nodes(node.rightChild())


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, trees: int = 8, depth: int = 3,
          precision: float = 0.99, seed: int = 42) -> CandidateModel:
    """Fit on all candidates of all texts; equal ones are one row with a weight.

    Those that overlap a strict match are positive; of the others, only those
    with a wrong format or a plainly other context are negative, and the rest is left out.
    The threshold is the lowest one that reaches ``precision`` on a fifth kept
    apart; without one, or without candidates of both kinds, nothing is selected.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.where(text.rlike("[0-9@]|[(\\[]at[)\\]]")).select(F.col(id_col).alias("id"), text.alias("text"))
    base = rows.withColumn("base", base_spans(F.col("text")))
    found = base.select("id", F.explode(with_context(
        F.col("text"), with_overlaps(candidates(F.col("text")), F.col("base"), KINDS))).alias("c"))
    values = features(F.col("c"))
    elsewhere = (values["says_other"] == 1) & (sum(values[f"says_{k}"] for k in CONTEXT) == 0)
    label = F.when(F.col("c.overlaps"), 1.0).when(misshapen(F.col("c")) | elsewhere, 0.0)
    table = found.select((hash_unit(seed, "id", "c.start", "c.found") < 0.2).alias("kept"), label.alias("label"),
                         *(v.alias(n) for n, v in values.items())).where("label IS NOT NULL")
    counted = table.groupBy("kept", "label", *FEATURES).agg(F.count("*").cast("double").alias("weight"))
    table = checkpointed(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(counted))
    fitted = table.where("NOT kept")
    if fitted.select("label").distinct().count() < 2:
        return CandidateModel()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, maxBins=32, weightCol="weight").fit(fitted)
    parts = tuple((float(w), _nodes(t._java_obj.rootNode() if hasattr(t, "_java_obj") else t.rootNode()))
                  for w, t in zip(model.treeWeights, model.trees))
    unset = CandidateModel(parts)
    margin = F.round(unset.margin(F.struct(*FEATURES)), 2)
    steps = table.where("kept").groupBy(margin.alias("m")).agg(
        F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("good")).orderBy(F.desc("m")).collect()
    total = good = 0.0
    threshold = float("inf")
    for r in steps:  # one row per distinct margin of a few small trees
        total, good = total + r["n"], good + r["good"]
        if good >= precision * total:
            threshold = r["m"]
    return CandidateModel(parts, threshold - 0.005)


def personal_data(docs: DataFrame, model: CandidateModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, added): strict matches, and selected candidates that overlap none of them.

    Both are arrays of (start, place, end, kind, found).  A null text counts as
    empty.  Added numbers count as ``phone``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), text.alias("text")).withColumn("base", F.when(
        F.col("text").rlike("[0-9@]"), base_spans(F.col("text"))).otherwise(in_order(match_spans(F.lit(""), "x", "x"), KINDS)))
    loose = with_context(F.col("text"), outside(candidates(F.col("text")), F.col("base"), KINDS))
    chosen = F.filter(loose, lambda c: model.margin(F.struct(
        *(v.alias(n) for n, v in features(c).items()))) >= model.threshold)
    named = F.transform(chosen, lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"),
        F.when(c["kind"] == "number", "phone").otherwise(c["kind"]).alias("kind"), c["found"].alias("found")))
    return rows.select(id_col, "base", in_order(named if model.trees else F.filter(named, lambda _: F.lit(False)), KINDS).alias("added"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` (in order, overlaps allowed) replaced by its kind in brackets."""
    def step(seen: Column, s: Column) -> Column:
        new = s["start"] >= seen["at"]
        piece = F.concat(F.substring(text, seen["at"] + 1, s["start"] - seen["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"),
                        F.when(new, F.concat(seen["out"], piece)).otherwise(seen["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
