import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts, numbered from 0."""
    def make(texts, first=0):
        rows = [(first + k, t, "en", "s", None if t is None else len(t)) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS)
    return make
