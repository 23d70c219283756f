from pathlib import Path

import pytest

from tests import messy
from tests.support import get_data_dir
from tillhouse.session import build_session
from tillhouse.sources.lake import Lake
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        # Retry failed tasks once to mimic cluster behavior.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            # Disable the optimizing JIT compiler, which only slows down the many tiny test queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def locations(tmp_path_factory) -> dict[str, str]:
    """Return paths to three full sets of tables: generated sales, synthetic edge cases, and empty."""
    messy_dir = tmp_path_factory.mktemp("messy")
    empty_dir = tmp_path_factory.mktemp("empty")
    messy.write_tables(messy_dir)
    messy.write_tables(empty_dir, size=0)
    return {
        "sales": get_data_dir("sf0.01"),
        "messy": str(messy_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture
def warehouse(spark, tmp_path: Path) -> Warehouse:
    """Return a warehouse at ``tmp_path``. Populate it with ``write_staging_table`` or ``write_table``."""
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    return Lake.under(tmp_path / "the lake")
