import pytest
from tokenizers import Tokenizer

from tallybank.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Reference encoder that gets a whole text's token IDs directly from ``tokenizers``."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
