import os
from pathlib import Path

import pytest

from basketry.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*]",
        app_name="basketry-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    from basketry.sources.warehouse import Warehouse

    name = "t_" + tmp_path.name.replace("-", "_").lower()[-40:]
    return Warehouse(spark, str(tmp_path / "warehouse"), database=name)
