import pytest


@pytest.fixture
def documents(spark):
    """Makes a documents table of (doc_id, text) rows with a column whose name operators use too."""

    def make(rows):
        rows = [(i, text, f"extra {i}") for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, document string")

    return make
