import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskweave.llm import packing
from riskweave.llm.packing import Capacity


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_sequences_give_back_every_document(make_docs, tokenizer_path):
    rng = random.Random(3)
    odd = [None, "", "Don't  STOP now\x1cor\x85never", "a<|endoftext|>b", "J̌É ΣΑΣ 12,5%", "x" * 9000, "\n\t",
           "from İstanbul to the \u0958 coast, then home again."]
    texts = odd + [" ".join(rng.choice(["the", "Model's", "zqx", "ünder", "42"]) for _ in range(rng.choice([5, 300, 6000])))
                   for _ in range(60)] + ["same text"] * 20
    docs = make_docs(texts)
    packed = packing.pack(packing.tokenized_pieces(docs, tokenizer_path, keep_ids=True))
    tokens = {r["sequence_id"]: np.frombuffer(r["token_ids"], "<u4") for r in packing.sequences(packed).collect()}
    plain = Tokenizer.from_file(tokenizer_path)
    got, filled = defaultdict(dict), defaultdict(int)
    for r in packed.collect():
        ids = tokens[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(ids.tobytes())
        got[r["doc_id"]][r["start"]] = ids.tolist()
        filled[r["sequence_id"]] += r["length"]
    for i, text in enumerate(texts):
        assert sum((got[i][s] for s in sorted(got[i])), []) == plain.encode(text or "", add_special_tokens=False).ids + [1]
    assert {k: len(v) for k, v in tokens.items()} == dict(filled) and max(filled.values()) <= 4096
    assert len(filled) <= sum(filled.values()) / 4096 * 1.1 + 1


def test_best_fit_respects_every_capacity():
    rng = np.random.default_rng(4)
    lengths = np.sort(rng.integers(1, 101, 2000))[::-1]
    room = Capacity(tokens=100, documents=3, attention=10_000)
    sequence, offset = packing.best_fit(lengths, room)
    for s in np.unique(sequence):
        part = lengths[sequence == s]
        assert part.sum() <= 100 and len(part) <= 3 and (part ** 2).sum() <= 10_000
        assert offset[sequence == s].tolist() == np.concatenate(([0], np.cumsum(part)[:-1])).tolist()
    loose, _ = packing.best_fit(lengths, Capacity(tokens=100, documents=100, attention=10_000))
    assert len(np.unique(loose)) <= np.ceil(lengths.sum() / 100) * 1.01
    with pytest.raises(ValueError):
        Capacity(tokens=100, attention=99)


def test_empty_table(make_docs, tokenizer_path):
    assert packing.pack(packing.tokenized_pieces(make_docs([]), tokenizer_path)).count() == 0


def test_latin_words_go_to_the_model_and_get_the_same_ids(tokenizer_path):
    words = packing.WordTokenizer(tokenizer_path)
    rng = random.Random(5)
    marks = [c for c in map(chr, range(33, 127)) if not c.isalnum()]
    made = ["".join(rng.choices(packing.LETTERS, k=rng.randint(1, 9))) + "".join(rng.choices(marks, k=rng.choice([0, 0, 1, 3])))
            for _ in range(5000)]  # made up for the test
    found = words._plain_words(made + ["İstanbul", "it's", "a1"])
    assert words.by_model and found == dict(zip(made, words._encode(made)))
