import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from shopmirror.llm.bpe.tokenizer import DEFAULT_VOCABULARY, BpeTokenizer


@pytest.fixture(scope="session")
def tokenizer() -> BpeTokenizer:
    return BpeTokenizer.from_file()


@pytest.fixture(scope="session")
def standard_tokenizer() -> Tokenizer:
    """Return a reference tokenizer from the ``tokenizers`` library with the same vocabulary."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
