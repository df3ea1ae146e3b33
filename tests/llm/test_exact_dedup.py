from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskweave.llm import exact_dedup

LONG = "word " * 40_000


@pytest.mark.parametrize("bits", [1, 8, exact_dedup.ROW_BITS, exact_dedup.BITMAP_BITS])
def test_groups_match_a_plain_grouping(make_docs, bits):
    texts = ["a", "b", "a", None, "", " ", LONG + "x", LONG + "y", LONG + "x", "A", "é", "é"] + ["same"] * 50
    want = defaultdict(list)
    for i, t in enumerate(texts):
        want[t or ""].append(i)
    got = exact_dedup.duplicate_groups(make_docs(texts), carry={"n": F.length("text")}, bitmap_bits=bits).collect()
    assert len(got) == len(texts)
    for r in got:
        group = want[texts[r["doc_id"]] or ""]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))
        assert r["n"] == (None if texts[r["doc_id"]] is None else len(texts[r["doc_id"]]))


def test_only_texts_that_share_length_and_beginning_are_hashed(make_docs):
    texts = [f"{i:05d}" for i in range(3000)] + ["x" * i for i in range(10, 300)] + ["12", "12", LONG + "x", LONG + "y"]
    got = exact_dedup.duplicate_groups(make_docs(texts)).where("digest IS NOT NULL").collect()
    assert {r["doc_id"] for r in got} == set(range(len(texts) - 4, len(texts)))


def test_dropping_keeps_one_row_of_each_text_and_all_columns(make_docs):
    docs = make_docs([(1, "a"), (2, "a"), (2, "a"), (3, "b"), (3, "c"), (4, "b"), (None, "a"), (None, "a")])
    docs = docs.withColumns({"kept": F.lit("theirs"), "digest": F.lit(1), "size": F.lit(2), "head": F.lit(3)})
    got = exact_dedup.drop_duplicates(docs)
    assert got.columns == docs.columns
    rows = sorted(((r["doc_id"] or 0, r["text"]) for r in got.collect()))
    assert rows == [(0, "a"), (0, "a"), (2, "a"), (3, "c"), (4, "b")]


def test_empty_table(make_docs):
    assert exact_dedup.drop_duplicates(make_docs([])).count() == 0
    assert exact_dedup.duplicate_groups(make_docs([])).count() == 0
