"""Secrets in text: known forms, and tokens that pass a battery of randomness tests.

A token's encoding is inferred from its characters.  If it is a random string in
that encoding, its characters are spread evenly (chi-squared test), rise and fall
as often as chance has it (runs test), and do not depend on the one before
(serial correlation).  The three statistics are summed.  How small that sum gets
by accident is measured on ordinary text of the same length, and a
false-discovery bound per length class decides which tokens count as secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.spans import in_order, match_spans, outside, with_value
from riskweave.session import checkpointed

KINDS = ["assign", "access", "hex", "random"]
BASE = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?[A-Za-z0-9+/_.=-]++",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
}
VALUE = r"^[A-Za-z_]+[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)$"
LENGTHS = [20, 24, 32, 48, 64]  # lower ends of the length classes; longer tokens are tested in windows of the last length
LOWER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
LETTERS = LOWER.upper() + LOWER + DIGITS
# Single characters are looked up in a table, ranges are compared one by one.
TOKEN = f"(?<![{LETTERS}+/_-])[{LETTERS}+/_-]{{20,}}+"
NOT_ORDINARY = f"{TOKEN}|[^{LETTERS}+/_-]++|[+/_-]++"
# From narrow to wide; the first that holds all characters is taken.
ENCODINGS = {
    "[0-9]+": DIGITS,
    "[0-9a-f]+": DIGITS + LOWER[:6],
    "[0-9A-F]+": DIGITS + LOWER[:6].upper(),
    "[a-z]+": LOWER,
    "[A-Z]+": LOWER.upper(),
    "[A-Z2-7]+": LOWER.upper() + "234567",
    "[0-9a-z]+": DIGITS + LOWER,
    "[0-9A-Z]+": DIGITS + LOWER.upper(),
    "[A-Za-z]+": LOWER.upper() + LOWER,
    ".*": LETTERS + "+/-_",
}


def _places(alphabet: str) -> Column:
    """For each ASCII code, how far its character is from the middle of ``alphabet``, which has an even length."""
    return F.lit([alphabet.find(chr(code)) - (len(alphabet) - 1) / 2 for code in range(128)])


def base_spans(text: Column) -> Column:
    """Matches of the known forms, in order."""
    assigned = F.filter(match_spans(text, BASE["assign"], "assign"),
                        lambda s: F.char_length(F.regexp_extract(s["found"], VALUE, 1)) >= 6)
    return in_order(F.concat(assigned, match_spans(text, BASE["access"], "access"), match_spans(text, BASE["hex"], "hex")), KINDS)


def randomness(token: Column) -> Column:
    """Sum of the squared test statistics: about 3 for a random string, larger for others."""
    encoded = lambda alphabet: F.struct(_places(alphabet).alias("places"), F.lit(float(len(alphabet))).alias("k"))
    letters = encoded(ENCODINGS[".*"])
    for pattern, alphabet in reversed(list(ENCODINGS.items())[:-1]):
        letters = F.when(token.rlike(f"^{pattern}$"), encoded(alphabet)).otherwise(letters)
    start = F.struct(token.alias("t"), letters.alias("a"), F.split(token, "").alias("chars"))

    def products(x: Column) -> Column:
        """Of each place with the next; 0 for the last."""
        places = F.transform(x["chars"], lambda c: F.get(x["a"]["places"], F.ascii(c)))
        return with_value(places, lambda p: F.transform(p, lambda a, i: a * F.coalesce(F.get(p, i + 1), F.lit(0.0))))

    def tests(x: Column, products: Column) -> Column:
        n, k = F.size(x["chars"]).cast("double"), x["a"]["k"]
        squares = F.aggregate(F.array_distinct(x["chars"]), F.lit(0.0), lambda a, c: a + F.pow(
            n - F.char_length(F.replace(x["t"], c, F.lit(""))), F.lit(2.0)))
        spread = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1))
        serial = F.aggregate(products, F.lit(0.0), lambda a, p: a + p) / ((k * k - 1) / 12 * F.sqrt(n - 1))
        # A run ends wherever the two halves of the alphabet meet.
        runs = (F.size(F.filter(products, lambda p: p < 0)) - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        return F.pow(F.greatest(spread, F.lit(0.0)), F.lit(2.0)) + serial * serial + runs * runs

    return with_value(start, lambda x: with_value(products(x), lambda p: tests(x, p)))


def length_class(n: Column) -> Column:
    found = F.lit(LENGTHS[0])
    for low in LENGTHS[1:]:
        found = F.when(n >= low, F.lit(low)).otherwise(found)
    return found


def pieces(token: Column) -> Column:
    """The strings of a token that are tested: all of it, in windows if it is long, and its long parts between marks.

    Windows start every 8 characters, and one ends where the token does.  A key
    behind a path or a readable head is a part of its own.
    """
    most = LENGTHS[-1]
    windows = F.concat(F.regexp_extract_all(token, F.lit(f"(?=(.{{{most}}})).{{8}}"), F.lit(1)), F.array(F.right(token, F.lit(most))))
    parts = F.regexp_extract_all(token, F.lit(f"[A-Za-z0-9]{{{LENGTHS[0]},{most}}}+"), F.lit(0))
    return F.array_distinct(F.concat(F.when(F.char_length(token) > most, windows).otherwise(F.array(token)), parts))


def _characters(piece: Column) -> Column:
    """Pieces of digits, of letters and of both have thresholds of their own."""
    return F.when(~piece.rlike("[A-Za-z]"), "digits").when(~piece.rlike("[0-9]"), "letters").otherwise("both")


def _level(piece: Column) -> Column:
    """The battery's sum in steps of a tenth."""
    return F.least(F.lit(1000), F.floor(10 * randomness(piece)).cast("int"))


def ordinary_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(characters, size, t): all ordinary letters with digits (``any``) and all ordinary ``digits``, cut into strings.

    Each text is cut into strings of the lengths in :data:`LENGTHS` in turn.  What
    is left of a text is joined to what is left of others and cut likewise.
    """
    cycle = sum(LENGTHS)
    plain = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), NOT_ORDINARY, "")
    kinds = F.explode(F.array(F.struct(F.lit("any").alias("characters"), F.col("plain").alias("t")),
                              F.struct(F.lit("digits").alias("characters"), F.regexp_replace("plain", "[^0-9]+", "").alias("t"))))
    texts = docs.select(F.xxhash64(id_col).alias("h"), plain.alias("plain")).select("h", kinds.alias("k")).select("h", "k.*").where("t <> ''")
    rest = checkpointed(texts.select("h", "characters", F.expr(f"right(t, char_length(t) % {cycle})").alias("t")).where("t <> ''"))
    groups = rest.count() // 100 + 1
    joined = rest.groupBy("characters", F.pmod("h", F.lit(groups))).agg(F.array_sort(F.collect_list(F.struct("h", "t"))).alias("parts"))
    whole = texts.select("characters", "t").union(joined.select("characters", F.array_join("parts.t", "")))
    runs = whole.select("characters", F.explode(F.regexp_extract_all("t", F.lit(f".{{{cycle}}}"), F.lit(0))).alias("run"))
    starts = [sum(LENGTHS[:i]) + 1 for i in range(len(LENGTHS))]
    pieces = F.array(*(F.struct(F.lit(n).alias("size"), F.substring("run", at, n).alias("t")) for at, n in zip(starts, LENGTHS)))
    return runs.select("characters", F.inline(pieces))


def thresholds(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, discovery_rate: float = 0.05) -> dict[tuple[str, int], int]:
    """For each kind of characters and length class, the highest level of :func:`_level` that still counts as random.

    Tokens are compared with :func:`ordinary_strings`.  A level's expected number
    of false discoveries is its share there times the number of pieces; it must
    stay below ``discovery_rate`` of the pieces found.
    """
    text, group = F.coalesce(F.col(text_col), F.lit("")), ["characters", "size"]
    found = F.flatten(F.transform(match_spans(text, TOKEN, "random"), lambda s: pieces(s["found"])))
    tokens = docs.select(F.explode(found).alias("t")).select(
        _characters(F.col("t")).alias("characters"), length_class(F.char_length("t")).alias("size"),
        _level(F.col("t")).alias("level"), F.lit(1).alias("token"))
    slices = ordinary_strings(docs, id_col, text_col).select("characters", "size", _level(F.col("t")).alias("level"), F.lit(0).alias("token"))
    counts = checkpointed(tokens.union(slices).groupBy(*group, "level").agg(
        F.sum("token").alias("tokens"), F.sum(1 - F.col("token")).alias("slices")))
    compared = F.when(F.col("characters") == "any", F.array(F.lit("letters"), F.lit("both"))).otherwise(F.array("characters"))
    counts = counts.withColumn("characters", F.explode(compared)).groupBy(*group, "level").agg(
        F.sum("tokens").alias("tokens"), F.sum("slices").alias("slices"))
    upto, whole = Window.partitionBy(*group).orderBy("level"), Window.partitionBy(*group)  # at most 1001 rows a class
    expected = (F.sum("slices").over(upto) + 1) / (F.sum("slices").over(whole) + 1) * F.sum("tokens").over(whole)
    passed = counts.select(*group, "level", (expected <= discovery_rate * F.sum("tokens").over(upto)).alias("ok"))
    best = passed.where("ok AND level < 1000").groupBy(*group).agg(F.max("level").alias("level"))
    return {(r["characters"], r["size"]): r["level"] for r in best.collect()}


def secrets(docs: DataFrame, levels: dict[tuple[str, int], int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, added): known forms, and random tokens that overlap none of them.

    Both are arrays of (start, place, end, kind, found); a null text counts as
    empty.  ``levels`` comes from :func:`thresholds`.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    most = F.lit(-1)
    rows = docs.select(F.col(id_col), text.alias("text")).withColumn("base", base_spans(F.col("text")))
    loose = outside(match_spans(F.col("text"), TOKEN, "random"), F.col("base"), KINDS)

    def random(piece: Column) -> Column:
        limit = most
        for (characters, size), level in levels.items():
            limit = F.when((_characters(piece) == characters) & (length_class(F.char_length(piece)) == size), F.lit(level)).otherwise(limit)
        return _level(piece) <= limit

    return rows.select(id_col, "base", in_order(F.filter(loose, lambda s: F.exists(pieces(s["found"]), random)), KINDS).alias("added"))
