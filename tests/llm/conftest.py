"""Fixtures for the corpus operators."""

from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from offerlake.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def ids_of(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole text and appends the EOS token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition.value)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
