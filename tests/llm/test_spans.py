import random

from pyspark.sql import functions as F

from riskweave.llm.spans import in_order, match_spans, with_context, with_overlaps


def test_overlaps_and_context_match_a_plain_search(make_docs):
    rng = random.Random(21)
    texts = [None, "", "é", "12", "ab12" * 2000, "😀1a2" * 900]
    texts += ["".join(rng.choice("ab12é ") for _ in range(rng.choice([9, 60, 3000]))) for _ in range(60)]
    text = F.coalesce("text", F.lit(""))
    kinds = ["letters", "mixed"]
    others = in_order(F.concat(match_spans(text, "[ab]{2,}", "letters"), match_spans(text, "b[12é]+", "mixed")), kinds)
    rows = make_docs(texts).withColumn("others", others).withColumn(
        "found", with_context(text, with_overlaps(match_spans(text, "[12]+a?", "digits"), F.col("others"), kinds))).collect()
    assert len(rows) == len(texts) and sum(len(r["found"]) for r in rows) > 1000
    for r in rows:
        for s in r["found"]:
            assert s["overlaps"] == any(o["start"] < s["end"] and s["start"] < o["end"] for o in r["others"])
            assert s["before"] == r["text"][max(0, s["start"] - 24):s["start"]]
            assert s["after"] == r["text"][s["end"]:s["end"] + 1]
