import random
import re

import numpy as np
import pytest
import xxhash

from riskweave.llm import simhash
from riskweave.operators.components import connected_components


def slow_fingerprint(text, k=4):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", low)
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, max_bits):
    """prints: {id: fingerprint}; smallest reachable id of each."""
    top, ids = {}, sorted(prints)
    for i in ids:
        if i in top:
            continue
        top[i], waiting = i, [i]
        while waiting:
            p = waiting.pop()
            for j in ids:
                if j not in top and (prints[p] ^ prints[j]).bit_count() <= max_bits:
                    top[j] = i
                    waiting.append(j)
    return top


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "a b c", "A b C d", "É é x\x1cy z\x0bw ÀB c D e f", "x y z w " * 5000])
def test_fingerprint(text):
    assert simhash.text_fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("segments,equal", [(6, 2), (7, 3), (9, 4)])
def test_links_connect_what_plain_comparison_connects(spark, monkeypatch, segments, equal):
    rng = random.Random(1)
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    prints = [rng.getrandbits(64) for _ in range(300)] + [0, (1 << 64) - 1]
    hub = rng.getrandbits(64)
    prints += [flip(hub, rng.randint(1, 7)) for _ in range(400)]  # a crowded neighbourhood
    for _ in range(40):  # chains, each member within reach of the one before only
        x = rng.getrandbits(64)
        for _ in range(5):
            prints.append(x := flip(x, rng.choice([3, 4, 4, 5])))
    prints = list(dict.fromkeys(prints))
    rng.shuffle(prints)
    want = slow_components(dict(enumerate(prints)), 4)
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 100)
    nodes = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)],
                                  "id long, fingerprint long")
    links = simhash.near_links(nodes, simhash.Ring(4, segments, equal))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {i: got.get(i, i) for i in want} == want


def test_components_of_long_paths(spark):
    path = [(i, i + 1) for i in range(100)] + [(200, 300), (300, 250), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {200: 200, 300: 200, 250: 200}


def test_near_duplicates_of_texts(make_docs):
    rng = random.Random(2)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(400)) for _ in range(20)]
    texts = base + [b + " end" for b in base[:10]] + base[:5] + [None, "", "  ", "one", "one"]
    want = slow_components({i: slow_fingerprint(t) for i, t in enumerate(texts)}, 4)
    docs = make_docs([(i, t) for i, t in enumerate(texts)] + [(None, "one")])
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert got == want
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in left.collect()) == [-1, *sorted(set(want.values()))]


def test_empty_table(make_docs):
    assert simhash.near_duplicates(make_docs([])).count() == 0
    assert simhash.drop_near_duplicates(make_docs([])).count() == 0
