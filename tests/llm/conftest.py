import pytest
from tokenizers import Tokenizer

from tripleshard.llm.encoders import tokenizer_file
from tripleshard.llm.queries import VOCABULARY


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(VOCABULARY))
