"""Edge-case document fixtures shared by the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.llm.made_up import DOCUMENTS_SCHEMA, generate_edge_case_documents

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "text_hash document row size kept reason spans score fingerprint component_id shard order "
    "lines dropped group node key host verdict n_words rank count start _salt _hash notices"
).split()


@pytest.fixture
def clashing():
    """Return a function that adds all ``CONFLICTING_COLUMNS`` with an incompatible map type."""
    map_col = create_map(lit("made"), lit("up"))
    return lambda df: df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, map_col))


@pytest.fixture
def odd_docs(frame, clashing) -> DataFrame:
    return clashing(
        frame(generate_edge_case_documents(), DOCUMENTS_SCHEMA).repartition(3)
    )


@pytest.fixture
def no_docs(frame) -> DataFrame:
    return frame([], DOCUMENTS_SCHEMA)


@pytest.fixture
def texts(frame):
    """Return a factory that creates a documents DataFrame from texts, with ids starting at 0."""
    return lambda *doc_texts: frame(
        [(n, text, "en", "s") for n, text in enumerate(doc_texts)], DOCUMENTS_SCHEMA
    )
