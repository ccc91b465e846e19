import pytest


@pytest.fixture
def documents(spark):
    """Makes documents of (doc_id, text) or (doc_id, text, lang, source), with extra columns of clashing names."""

    def make(*rows):
        rows = [(*r, *(None, None)[len(r) - 2:], 7, "own") for r in rows]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, size int, language string")

    return make
