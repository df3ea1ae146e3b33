import random

import pytest
from pyspark.sql import functions as F

from riskweave.llm import pii
from riskweave.llm.spans import as_text
from tests.llm.reference_spans import personal

# Made up for the test: none of these belongs to anybody.
TEXTS = [
    None, "", "none here", "a@b.c@d.e f@g", "mail x.y+z@mail-1.example.com, é😀 q@w.e.r.", "a@b@c.d", "._%@x.y._@z.w",
    "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 0001.02.3.255 1..2.3.4 10.0.0.1 0.0.0.0 00.000.0.256 99999999999999999999999999.1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 41111111111111111111111111, 4111  1111 1111 1111",
    "+1 (632) 555-4827, +1.2, +49 30 1234567 8 9 1234 5678, ++1234567890-, +1 23456789)",
    "\x01 a@b.c \x01\x02 1.1.1.1", "x" * 200_000 + "@y.z", "7" * 50_000, "1 " * 30_000, "+1" + " " * 50_000 + "2",
    "x@" + "b." * 100_000 + "c", "x [at] b" + " [dot] b" * 50_000,
]
MANY = "10.0.0.1 a@b.c é " * 10_000


def test_strict_spans(make_docs):
    rng = random.Random(7)
    mixed = ["".join(rng.choice(["a", "@", ".", "0", "1", "23", " ", "-", "+", "(", "255", "4111111111111111", "é", "\n"])
                     for _ in range(60)) for _ in range(300)]
    texts = [*TEXTS, MANY, *mixed]
    got = make_docs(texts).select("doc_id", as_text(pii.base_spans(F.coalesce("text", F.lit("")))).alias("s")).collect()
    assert {r["doc_id"]: r["s"] for r in got} == {i: personal(t) for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def trained(make_docs):
    """Made-up texts: numbers after "call" are phone numbers, those after "order" are not."""
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = []
    for _ in range(600):
        texts.append(rng.choice([f"please call +1 ({digits(3)}) {digits(3)}-{digits(4)} today",
                                 f"write to {digits(2)}x@mail.example.com now", f"order {digits(11)} left", f"at {digits(2)}/{digits(2)}/{digits(4)}"]))
    return pii.train(make_docs(texts))


def test_trees_add_spans_and_leave_strict_ones(make_docs, trained):
    texts = ["call (632) 555-4827 now", "write joe [at] mail.example.com", "order 48210394821 left", "call +1 (632) 555-4827"]
    rows = {r["doc_id"]: r for r in pii.personal_data(make_docs(texts + TEXTS), trained).collect()}
    assert len(rows) == len(texts + TEXTS)
    assert not rows[2]["added"] and len(rows[3]["base"]) == 1 and not rows[3]["added"]
    assert rows[0]["added"] or rows[1]["added"]


def test_loose_forms_in_the_training_texts_are_not_learnt_as_harmless(make_docs):
    """Made-up texts, most of them with personal data in a loose form."""
    rng = random.Random(9)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    forms = [lambda: f"call ({digits(3)}) {digits(3)}-{digits(4)} now", lambda: f"write joe{digits(2)} [at] mail.example.com",
             lambda: f"call +1 ({digits(3)}) {digits(3)}-{digits(4)} now", lambda: f"write to joe{digits(2)}@mail.example.com",
             lambda: f"order {digits(11)} left", lambda: f"at {digits(2)}/{digits(2)}/{digits(4)}"]
    model = pii.train(make_docs([rng.choice(forms[:2] + forms)() for _ in range(800)]))
    texts = ["call (632) 555-4827 now", "write joe [at] mail.example.com", "order 48210394821 left", "at 12/10/2024"]
    rows = {r["doc_id"]: r["added"] for r in pii.personal_data(make_docs(texts), model).collect()}
    assert [bool(rows[i]) for i in range(4)] == [True, True, False, False]


def test_untrained_model_adds_nothing(make_docs):
    model = pii.train(make_docs([]))
    assert model == pii.CandidateModel()
    assert all(not r["added"] for r in pii.personal_data(make_docs(TEXTS), model).collect())


def test_redaction(make_docs):
    text = F.col("text")
    got = make_docs(["é a@b.c, 1.2.3.4."]).select(pii.redact(text, pii.base_spans(text))).first()[0]
    assert got == "é [email], [ip]."


def test_trees_learn_from_every_candidate(make_docs, monkeypatch):
    """The numbers are made up for the test."""
    weights = []

    class Recorder(pii.GBTClassifier):
        def fit(self, table):
            weights.append(table.agg(F.sum("weight")).first()[0])
            return super().fit(table)

    monkeypatch.setattr(pii, "GBTClassifier", Recorder)
    pii.train(make_docs(["order 48210394821 left, " * 99 + "call +1 (632) 555-4827"] * 400), trees=1)
    assert 0.78 * 40_000 < weights[0] < 0.82 * 40_000
