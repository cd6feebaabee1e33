"""Fixtures for the tokenizer under test and a ``tokenizers`` reference using the same file."""

import os
from pathlib import Path

import pytest
import tokenizers

from claimloom.llm import bpe


@pytest.fixture(scope="session")
def tokenizer() -> bpe.Tokenizer:
    return bpe.load_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    path = Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE)
    return tokenizers.Tokenizer.from_file(str(path))


@pytest.fixture(scope="session")
def library_ids(library_tokenizer):
    return lambda text: library_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
