import pytest


@pytest.fixture
def texts(spark):
    """Builds a documents table from a list of texts, with ids from 0."""

    def build(values):
        rows = [(i, v, f"s{i % 3}" if i % 4 else None, "en") for i, v in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")

    return build
