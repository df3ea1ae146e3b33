import random
from collections import Counter

import numpy as np
import pytest

from riskweave.llm import spelling


def one_edit(u, v):
    if u == v or abs(len(u) - len(v)) > 1:
        return False
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v)) == 1
    u, v = sorted((u, v), key=len)
    return any(v[:i] + v[i + 1:] == u for i in range(len(v)))


def some_words(n, letters="abé", least=3, most=9, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(least, most))) for _ in range(n)]


def test_walk_against_all_pairs():
    lists = [sorted(set(some_words(300, least=0))), ["ab"], sorted(set(some_words(80, "ab", 1, 20, 2)))]
    words, first = sum(lists, []), np.repeat([0, len(lists[0]), len(lists[0]) + 1], [len(x) for x in lists])
    asked = np.arange(0, len(words), 2)
    got = sorted(zip(*(x.tolist() for x in spelling.one_edit_pairs(words, first, asked))))
    assert got == [(i, j) for i in asked.tolist() for j, v in enumerate(words) if first[i] == first[j] and one_edit(words[i], v)]


def plain_variants(words):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(rows)


@pytest.mark.parametrize("tile", [4096, 5])
def test_variants_against_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    draw = random.Random(3)
    running = [w for w in set(some_words(250, "abcé", 6, 10, 4)) for _ in range(int(10 ** (3 * draw.random() ** 3)) + 1)]
    running += ["geschichte"] * 300 + ["geschichten"] * 25 + ["geschihten"] * 2 + ["gescichte"] * 2 + [None, "", "abc"]
    got = spelling.variants(spark.createDataFrame([(w,) for w in running], "word string")).collect()
    want = plain_variants(running)
    assert sorted(tuple(r) for r in got) == want
    assert any(r[1] and r[2] != r[1] for r in want)  # a form that has a form itself


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling.variants(empty).count() == 0
    assert spelling.variants(spark.createDataFrame([("lonely",), (None,)], "word string")).count() == 0


def test_words_of_a_text(make_docs):
    rows = make_docs(["Ünder the ÉCOLE-house, don't_x2 Zürich×÷", None, ""]).orderBy("doc_id").select(spelling.words("text").alias("w")).collect()
    assert [r["w"] for r in rows] == [["Ünder", "the", "École", "house", "don", "t", "x", "zürich×÷"], [], []]
