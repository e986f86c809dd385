"""Fixture that loads a public tokenizer as both a ``Vocabulary`` and a reference ``Tokenizer``."""

from __future__ import annotations

import os
from functools import cache

import pytest
from tokenizers import Tokenizer

from vintagelake.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, Vocabulary


@pytest.fixture(scope="session")
def tokenizer_pair():
    @cache
    def load(name: str) -> tuple[Vocabulary, Tokenizer]:
        return Vocabulary.load(name), Tokenizer.from_file(
            f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{name}"
        )

    return load
