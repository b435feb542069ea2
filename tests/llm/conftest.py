import pytest

from tests.llm.documents import EDGE_CASE_SCHEMA, edge_case_rows


@pytest.fixture(scope="session")
def awkward(frame):
    """Edge-case documents with null, empty, long and duplicate values, and column names that collide with the operators'."""
    return frame(EDGE_CASE_SCHEMA, edge_case_rows())


@pytest.fixture(scope="session")
def no_documents(frame):
    return frame(EDGE_CASE_SCHEMA, [])


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from texts, with sequential ids starting at 0."""
    return lambda texts: frame("doc_id long, text string", enumerate(texts))
