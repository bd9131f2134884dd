import pytest

from tests.llm.corpus import (
    read_dataset_rows,
    write_empty_datasets,
    write_with_edge_case_rows,
)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return the path to a corpus large enough for model training."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd-corpus")
    write_with_edge_case_rows(f"{data_root}/sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_rows(odd_dir) -> list[tuple]:
    return read_dataset_rows(odd_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    write_empty_datasets(f"{data_root}/sf0.001", output_dir)
    return str(output_dir)
