"""Fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from lanewright.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def vocabulary(tokenizer_path: str) -> Vocabulary:
    return Vocabulary.load(tokenizer_path)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)
