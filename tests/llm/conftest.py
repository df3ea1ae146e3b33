import pytest

DOC = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, or from (id, text) or (id, text, source) tuples."""

    def build(rows, extra=""):
        full = []
        for i, r in enumerate(rows):
            r = r if isinstance(r, tuple) else (i, r)
            full.append((r[0], r[1], None, r[2] if len(r) > 2 else None, len(r[1] or "")))
        return spark.createDataFrame(full, DOC)

    return build
