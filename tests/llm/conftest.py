import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (doc_id, text[, lang, source]) rows."""

    def build(rows):
        full = [(*r, *("en", "a")[len(r) - 2 :])[:4] for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string")

    return build
