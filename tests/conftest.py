import os
import uuid
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests import samples
from tests.settings import CLUSTER_LIKE_CONF
from tillroll.session import build_session, changed_settings
from tillroll.sources.lake import Lake
from tillroll.sources.warehouse import CatalogWarehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Spark's default page size would zero out 64 MB for every small sort and aggregation.
        "spark.buffer.pageSize": "2m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillroll-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark SQL settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(changed_settings(spark, conf))


@pytest.fixture
def like_a_cluster(configure):
    configure(CLUSTER_LIKE_CONF)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample shops")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return samples.write_data_dir(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return samples.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path) -> CatalogWarehouse:
    return CatalogWarehouse(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse")
    )
