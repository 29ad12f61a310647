from pathlib import Path

import pytest

from tests.llm.corpora import write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample corpus plus edge-case documents and return its path."""
    output_dir = tmp_path_factory.mktemp("corpus")
    write_edge_case_corpus(output_dir, sample=data_root / "sf0.001")
    return str(output_dir)
