from pathlib import Path

import pytest
from tokenizers import Tokenizer

from mergeline.llm.encoding import Encoder, resolve_vocabulary_path
from mergeline.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir) -> str:
    """Path to sample tables with enough documents to contain secrets and to train on labels."""
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder(resolve_vocabulary_path(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def plain_ids():
    """Reference encoder that tokenizes the full text in a single call to the tokenizer library."""
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
