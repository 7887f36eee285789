"""Tokenizer fixture for the corpus tests."""

import os

import pytest

from sensorlake.llm.token_files import default_tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder of the vocabularies")
    return default_tokenizer_file()
