"""The whole chain from documents to packed sequences, on small tables with odd rows."""

import corpus_pipeline

CLEAN = "the river runs past {0} quiet houses and {1} old mills before it meets the sea near {2} sandy hills"


def write(spark, folder, rows):
    """Made-up documents; those labelled toxic say so in one sentence."""
    labels = [(i, 1, int("vile" in text)) for i, text, _ in rows if text and i % 2 == 0]
    spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "doc_id", "text", "CAST(NULL AS STRING) lang", "source", "CAST(length(text) AS LONG) n_chars").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_odd_and_repeated_rows(spark, scratch):
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ri", "so", "tu") for b in ("ban", "dor", "fel", "gim", "har", "jul")]
    clean = [(i, ". ".join(CLEAN.format(*(words[(i * k + j * 7) % 48] for k in (1, 5, 11))) for j in range(4)), "web") for i in range(60)]
    toxic = [(100 + i, f"{clean[i][1]}. you are a vile rotten fool {words[i]}", "web") for i in range(40)]
    odd = [(200, None, None), (201, "", "web"), (202, "", None), (203, "word " * 6000, "books"), (59, clean[59][1], "web"), (300, clean[3][1], "web")]
    packed = corpus_pipeline.run(spark, write(spark, scratch, clean + toxic + odd)).collect()
    ids = {r["doc_id"] for r in packed}
    assert not ids & {r[0] for r in toxic} and len(ids & {r[0] for r in clean}) >= 20
    assert not {3, 300} <= ids  # of equal texts one stays
    used = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 4096


def test_no_rows(spark, scratch):
    assert corpus_pipeline.run(spark, write(spark, scratch, [])).count() == 0
