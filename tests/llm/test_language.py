import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskweave.llm import language


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(12)
    parts = {"aa": ["the", "ing", "wh"], "bb": ["ção", "lh", "os"], "cc": ["sch", "ü", "ein"]}
    text = lambda k: " ".join("".join(rng.choice(parts[k] + ["an", "er"]) for _ in range(3)) for _ in range(rng.choice([4, 30, 300])))
    rows = [(i, text(k), k) for i in range(600) for k in [rng.choice("aaabc") * 2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = [(1000, None, "aa"), (1001, "123 !? ²½", None), (1002, "", "bb"), (None, "the the", "aa"), (1003, "thing " * 50_000, None)]
    model = language.train(docs.where("doc_id < 400").union(spark.createDataFrame(odd, docs.schema)))
    assert model.languages == ["aa", "bb", "cc"]
    test = docs.where("doc_id >= 400").union(spark.createDataFrame(odd, docs.schema))
    got = test.select("doc_id", "lang", language.language(F.col("text"), model).alias("l")).collect()
    held = [r for r in got if r["doc_id"] and r["doc_id"] < 1000]
    assert sum(r["lang"] == r["l"]["lang"] for r in held) >= 0.97 * len(held)
    assert all(0 <= r["l"]["score"] <= 1 for r in got)
    assert {r["doc_id"]: r["l"]["lang"] for r in got if r["doc_id"] and r["doc_id"] >= 1000} == {
        1000: "und", 1001: "und", 1002: "und", 1003: "aa"}


def test_nothing_to_learn_from(spark, make_docs):
    model = language.train(make_docs([]))
    assert make_docs(["text"]).select(language.language(F.col("text"), model).alias("l")).first()["l"]["lang"] == "und"


@pytest.mark.parametrize("words", [3000, 8000])
def test_languages_with_long_texts_only_are_learnt(spark, words):
    rng = random.Random(3)
    text = lambda ends: " ".join(rng.choice(["mi", "ta", "ro"]) + rng.choice(ends) for _ in range(words))
    rows = [(i, text(["ska", "vo"]) if i % 2 else text(["lin", "ge"]), ["dd", "ee"][i % 2]) for i in range(20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict(["taska rovo miska", "rolin mige tage"])[0] == ["ee", "dd"]


def test_model_solves_the_plain_kernel_ridge_regression():
    """With every text as a landmark, the values are those of ridge regression on the full kernel matrix."""
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcde fg") for _ in range(60)) for _ in range(40)]
    languages = ["p", "q"] * 20
    grams = [{f" {t} "[i:i + n] for n in (1, 2, 3) for i in range(len(t) + 3 - n)} for t in texts]
    kernel = np.array([[len(a & b) / (len(a) * len(b)) ** 0.5 for b in grams] for a in grams])
    y = np.array([[lang == "p", lang == "q"] for lang in languages], float)
    want = kernel @ np.linalg.solve(kernel + 20 * 1e-2 / 2 * np.eye(40), y)  # each language's 20 texts weigh 1 together
    model = language.fit(list(language.packed(pd.Series(texts))), languages)
    assert np.abs(language.presence(texts) @ model.weights - want).max() < 0.05  # a few n-grams share a cell
