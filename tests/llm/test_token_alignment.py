import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskweave.llm import token_alignment
from riskweave.llm.token_alignment import Aligner, align

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made up for the test: odd spacing, marks, several scripts, strings of special tokens and the mark that pieces use for spaces.
TEXTS = ["The quick brown fox, the lazy dog.", "Straßenbahnhaltestelle à l'école; niño's  two  spaces", " leading and trailing ", "\n\tline\n  two \n",
         "a b c a b c", "<|endoftext|> <s> and </s>", "İstanbul 東京 🎉🎉 é", "", None, " ", "one▁two three", "under▁ mark", "x" * 3000,
         "don't  we're here \x1c \x85 end", "The quick brown fox, the lazy dog.", "  　 wide", "12345 67,890.12 $%&"]


def plain(texts):
    """Token by token over whole texts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    code = token_alignment.byte_level_characters()
    results, linked = [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
        parts = [[bytes(code[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if not text or any(b"".join(p) != whole for p in parts):
            results.append((0, 0, 0, ""))
            linked.append([])
            continue
        spans = [[(sum(map(len, p[:i])), sum(map(len, p[:i + 1]))) for i in range(len(p))] if len(p) < 500 else None for p in parts]
        if None in spans:
            spans = [list(zip(np.cumsum([0, *map(len, p)]).tolist(), np.cumsum([*map(len, p)]).tolist())) for p in parts]
        ends = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, low = [], 0
        for high in ends:
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(side, span) if low <= s and e <= high) for side, span in zip(ids, spans)))
            low = high
        results.append((len(ids[0]), len(ids[1]), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        linked.append([(i, j) for i, (s, e) in zip(ids[0], spans[0]) for j, (t, f) in zip(ids[1], spans[1]) if s < f and t < e])
    counts, best = Counter(p for links in linked for p in set(links)), defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, n_groups, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), digest)
            for (n_a, n_b, n_groups, digest), links in zip(results, linked)], counts


@pytest.mark.parametrize("frequent", [100_000, 20])
def test_documents_and_pairs_against_whole_texts(make_docs, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    documents, pairs = align(make_docs(TEXTS).repartition(3), *PATHS)
    want, counts = plain(TEXTS)
    assert [tuple(r)[1:] for r in documents.orderBy("doc_id").collect()] == want
    assert {(r["a"], r["b"]): r["documents"] for r in pairs.collect()} == counts


def test_words_in_any_company(data_dir):
    """Words that are remembered or forgotten give the same as whole texts."""
    import pyarrow.parquet as pq

    texts = pq.read_table(f"{data_dir}/sf0.001/documents.parquet")["text"].to_pylist()[:40]
    texts = [t for t in texts if t and len(t) < 5000]
    aligner = Aligner(*PATHS)
    for some in (texts[:10], texts):
        found = aligner.documents(some)
        assert list(zip(found["n_a"], found["n_b"], found["n_groups"], found["groups_sha256"])) == [
            (r[0], r[1], r[2], r[-1]) for r in plain(some)[0]]


def test_repeated_rows_and_no_rows(make_docs):
    documents, pairs = align(make_docs([(1, "same words"), (1, "same words"), (2, None)]), *PATHS)
    assert documents.count() == 3 and {r["documents"] for r in pairs.collect()} == {2}
    documents, pairs = align(make_docs([]), *PATHS)
    assert documents.count() == 0 and pairs.count() == 0
