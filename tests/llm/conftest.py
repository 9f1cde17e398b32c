import os

import pytest
from tokenizers import Tokenizer

from retailmart.llm import corpus


@pytest.fixture(scope="session")
def vocabulary():
    return corpus.load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    """Reference Hugging Face tokenizer that this library's implementation must match."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], corpus.TOKENIZER_FILE)
    )
