import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_clashing_columns,
    write_table,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def odd_corpus(odd_docs, tmp_path_factory):
    """Path to a dataset containing the edge-case documents."""
    return write_table(tmp_path_factory.mktemp("odd_corpus"), "documents", odd_docs)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
