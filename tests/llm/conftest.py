import pytest

#: Column order of the stored documents.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents frame from texts; ids count from 0."""
    def build(texts, first=0):
        rows = [(first + i, t, None, "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return build
