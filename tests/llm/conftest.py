import pyarrow.parquet as pq
import pytest

from foldsmith.llm import bpe, jobs


@pytest.fixture(scope="session")
def texts(data_dir):
    """Return the workspace's document texts, keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture(scope="session")
def labels(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def vocabulary():
    return bpe.Vocabulary.from_tokenizer_file(jobs.tokenizer_path(jobs.TOKENIZER_FILE))
