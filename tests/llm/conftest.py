import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A small table of real documents."""
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


@pytest.fixture()
def rows(spark):
    """Make a table of documents with odd columns from (doc_id, text, source) rows."""

    def make(*found):
        # Names that operators use inside must not clash with the table's own columns.
        full = [(i, t, "en", s, 0, "x", 1) for i, t, s in found]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, size string, key int"
        )

    return make
