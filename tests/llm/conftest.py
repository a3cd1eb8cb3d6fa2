"""Shared fixtures for the corpus directories and BPE vocabulary."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assaylake.llm import bpe
from assaylake.llm.chunks import vocabulary_path
from assaylake.llm.queries import RANK_FILE
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents


def _write_input_tables(directory: Path, rows: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), directory / "documents.parquet"
    )
    return str(directory)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_input_tables(
        tmp_path_factory.mktemp("odd_corpus"), make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_input_tables(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(
    scope="session", params=["odd_corpus_dir", "empty_corpus_dir", "sample_dir"]
)
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Corpus directory, parametrized over the edge-case, empty and sample corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def vocabulary(spark):
    return bpe.load_vocabulary(spark, vocabulary_path(RANK_FILE))
