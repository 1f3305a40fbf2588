import base64

import pytest
import tiktoken

from crewlens.llm.bpe import SPLIT_PATTERN, BytePairCodec
from crewlens.llm.queries import BPE_VOCABULARY, tokenizer_file


@pytest.fixture(scope="session")
def ranks():
    lines = tokenizer_file(BPE_VOCABULARY).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec.from_file(tokenizer_file(BPE_VOCABULARY))


@pytest.fixture(scope="session")
def library(ranks):
    """Return a reference tiktoken encoding with the same vocabulary as ``codec``."""
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
