import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory for document DataFrames with extra columns that expose name collisions."""
    return lambda rows, schema=DOCUMENT_SCHEMA: with_conflicting_columns(
        frame(rows, schema).coalesce(3)
    )
