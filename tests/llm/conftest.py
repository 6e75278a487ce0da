import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Documents in the tables' own layout, from (doc_id, text) pairs."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "src", None if t is None else len(t)) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long")
    return build
