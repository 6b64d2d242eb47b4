"""Fixtures that load public tokenizer vocabularies from ``TOKENIZER_DIR``."""

import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tastemill.llm.pieces import Vocabulary
from tastemill.llm.queries import EOS_TOKEN_ID, load_packing_vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir: str) -> Vocabulary:
    return load_packing_vocabulary(tokenizer_dir)


@pytest.fixture(scope="session")
def ids_of(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole document in one call and appends the EOS token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
