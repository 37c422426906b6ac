import pytest

from tests.llm.support import large_corpus_routes


@pytest.fixture
def as_if_huge(spark):
    with large_corpus_routes(spark):
        yield
