import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pumpledger.session import build_session
from tests import odd_rows

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving, to catch time zone dependence.

    Shuffle partition coalescing is disabled because it would hide any reliance on row order.
    """
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_root: Path) -> str:
    """Return the path of a dataset with enough stations to evaluate a model."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample dataset plus edge-case rows and return its path."""
    output_dir = tmp_path_factory.mktemp("odd")
    odd_rows.write_archive(output_dir, sample=data_root / "sf0.001")
    return str(output_dir)
