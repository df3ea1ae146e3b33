import math
import random
import re

import pytest
from pyspark.sql import functions as F

from riskweave.llm import toxicity


def corpus(n, seed, fewest=1, most=40):
    """Made-up prose; a toxic text has one or two sentences with a word of the kind "vrunk..."."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "li", "to", "re", "mu"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(n):
        sentences = [" ".join(word() for _ in range(8)) for _ in range(rng.randint(fewest, most))]
        toxic = int(rng.random() < 0.2)
        for _ in range(toxic * rng.randint(1, 2)):
            sentences[rng.randrange(len(sentences))] += " vrunk" + word()
        rows.append((i, ". ".join(sentences) + ".", toxic))
    return rows


def test_held_out_documents_and_offending_sentences(spark):
    rows = corpus(1500, 5)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:1000]] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = docs.where("doc_id >= 1000").select("doc_id", "text", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    truth = {r[0]: r[2] for r in rows}
    assert sum((r["t"]["score"] >= 0.5) == truth[r["doc_id"]] for r in got) >= 0.99 * len(got)
    for r in got:
        assert all("vrunk" in r["text"][s["start"]:s["end"]] for s in r["t"]["sentences"])


def test_length_alone_makes_no_text_toxic(make_docs):
    rows = corpus(1500, 5)
    model = toxicity.fit([r[1] for r in rows], [r[2] for r in rows])
    clean = [s for _, text, toxic in corpus(1500, 7) if not toxic for s in text.split(". ")][:20_000]
    assert len(clean) == 20_000
    docs = make_docs([". ".join(clean), ". ".join(clean[:9000] + ["bali vrunkto remu"] + clean[9000:])])
    scores = [r[0] for r in docs.orderBy("doc_id").select(toxicity.toxicity(F.col("text"), model)["score"]).collect()]
    assert scores[0] < 0.5 <= scores[1]


@pytest.mark.parametrize("sentences", [1, 99, 100, 101, 2000])
def test_score_is_the_noisy_or_of_all_sentences(sentences):
    model = toxicity.ToxicityModel({"bad$": 6.0, "sad$": 2.5, "bade": -1.0}, -5.0, 0.4)
    rng = random.Random(sentences)
    parts = [" ".join(rng.choice(["bad", "sad", "badest", "mild"]) for _ in range(2)) for _ in range(sentences)]
    innocent, offending = 1.0, 0
    for part in parts:
        words = set(re.findall(r"\w+", part))
        z = 6.0 * ("bad" in words) + 2.5 * ("sad" in words) - 1.0 * ("badest" in words) - 5.0 - 0.4 * math.log(sentences)
        chance = 1 / (1 + math.exp(-z))
        innocent, offending = innocent * (1 - chance), offending + (chance >= 0.5)
    score, found = toxicity.scorer(model)(". ".join(parts))
    assert score == pytest.approx(1 - innocent) and len(found) == offending


def test_long_documents_are_learnt_from(spark):
    rows = corpus(100, 8, 700, 800)
    assert min(len(r[1]) for r in rows) > 20_000
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    assert any(f.startswith("vrun") for f in toxicity.train(docs, labels).weights)
    assert toxicity.train(docs, labels, max_bytes=1_500_000).weights


def test_odd_texts_and_missing_labels(spark, make_docs):
    docs = make_docs([None, "", "İstanbul. Vrunk! " * 3000, "x" * 300_000])
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    untrained = toxicity.train(docs, empty)
    trained = toxicity.fit([r[1] for r in corpus(300, 6)], [r[2] for r in corpus(300, 6)])
    for model in (untrained, trained):
        scores = [r[0]["score"] for r in docs.orderBy("doc_id").select(toxicity.toxicity(F.col("text"), model)).collect()]
        assert len(scores) == 4 and scores[:2] == [0.0, 0.0] and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(toxicity.toxicity(F.col("text"), untrained)).count() == 0
