"""Fixtures for document DataFrames and the reference tokenizer for token counts and IDs."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from pagemill.llm.tokenizer import read_tokenizer
from tests.llm.corpora import CONFLICTING_COLUMNS, DOCS_SCHEMA


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory for partitioned documents with extra columns to test name collisions."""

    def build(rows, schema=DOCS_SCHEMA, partitions=3):
        extra_columns = {name: lit(f"my {name}") for name in CONFLICTING_COLUMNS}
        return frame(schema, rows).repartition(partitions).withColumns(extra_columns)

    return build


@pytest.fixture(scope="session")
def untidy(documents):
    """Like `documents`, but add duplicate rows and a null-ID row that operators should ignore."""

    def build(rows, schema=DOCS_SCHEMA, partitions=3):
        return documents([*rows, *rows[::4], (None, *rows[-1][1:])], schema, partitions)

    return build


@pytest.fixture(scope="session")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
