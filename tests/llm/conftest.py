"""Shared fixture for the tokenizer files."""

from pathlib import Path

import pytest

from jobtide.llm.tokens import default_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(default_tokenizer_path()).parent
