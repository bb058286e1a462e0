import pytest
import tokenizers

from starcast.llm import jobs
from tests.llm.support import (
    make_documents,
    edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_documents(spark, edge_case_documents()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer():
    return jobs.load_default_tokenizer()


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Return a function that encodes text directly with the tokenizers library and appends the EOS token id."""
    reference_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        jobs.EOS_TOKEN_ID,
    ]
