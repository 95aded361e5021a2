import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airtally.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from airtally.session import build_session, configured
from tests.odd_rows import write_with_edge_cases

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "2",
            "spark.buffer.pageSize": "1m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added to its tables."""
    output_dir = tmp_path_factory.mktemp("data")
    write_with_edge_cases(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def at(tmp_path: Path) -> Callable[[str], str]:
    """Return a function that resolves a name to a path in the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def without_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and lower the hot-key threshold so small inputs use skew joins."""
    settings = {
        BROADCAST_BYTES_SETTING: "-1",
        HOT_KEY_ROWS_SETTING: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        yield
