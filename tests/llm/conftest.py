import pytest

from chartloom.llm.tables import read_table


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    """Return the path of the smallest sample with enough labelled documents to evaluate a classifier."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return {
        row.doc_id: row for row in read_table(spark, corpus_dir, "documents").collect()
    }
