import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; ids count from 0. All texts are made up."""
    def build(texts, **columns):
        rows = [(i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i],
                 len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return build
