"""Input fixtures shared by the corpus query tests."""

import pytest

from tests.llm.corpora import sample_corpus_dir, write_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, odd_corpus, empty_corpus):
    return (
        sample_corpus_dir()
        if request.param == "sample"
        else {"odd": odd_corpus, "empty": empty_corpus}[request.param]
    )


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a DataFrame from texts, with sequential IDs starting at 0."""
    return lambda texts: frame("doc_id LONG, text STRING", *enumerate(texts)).coalesce(
        2
    )
