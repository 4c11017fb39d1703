"""Fixtures for the corpus tests."""

import random

import pytest
import tiktoken

from ordermill.llm.queries import load_corpus_tokenizer
from tests.llm.corpus import DOCUMENTS_DDL, edge_case_rows
from tests.support import make_df


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def odd_docs(spark):
    return make_df(spark, DOCUMENTS_DDL, edge_case_rows())


@pytest.fixture
def no_docs(spark):
    return make_df(spark, DOCUMENTS_DDL, [])


@pytest.fixture(scope="session")
def tokenizer():
    return load_corpus_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer):
    """A reference tiktoken encoding with the same vocabulary as ``tokenizer``."""
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens)}
    return tiktoken.Encoding(
        "same", pat_str=tokenizer.pattern, mergeable_ranks=ranks, special_tokens={}
    )
