import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) or longer tuples; the texts in these tests are made up."""
    def build(rows):
        full = []
        for r in rows:
            r = tuple(r) + (None,) * (4 - len(r))
            full.append((*r[:4], None if r[1] is None else len(r[1])))
        return spark.createDataFrame(full, DOCUMENTS)
    return build
