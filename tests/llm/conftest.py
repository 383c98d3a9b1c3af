import pyarrow.parquet as pq
import pytest

from levymill.llm.vocabulary import BYTE_BPE, MULTILINGUAL_BYTE_BPE, read_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def vocabulary(spark):
    return read_vocabulary(spark, BYTE_BPE)


@pytest.fixture(scope="session")
def multilingual(spark):
    return read_vocabulary(spark, MULTILINGUAL_BYTE_BPE)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def sample_docs(medium_dir):
    return pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
