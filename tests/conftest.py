"""Fixtures shared by all tests."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from habitlens import settings
from habitlens.session import build_session
from habitlens.storage.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import AS_OF, KEY, OTHER_KEY, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to verify results are time zone independent.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def pinned_settings() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(settings.AS_OF, AS_OF.isoformat())
        patch.setenv(settings.DATA_KEY, base64.b64encode(KEY.material).decode())
        patch.setenv(
            settings.NEXT_DATA_KEY, base64.b64encode(OTHER_KEY.material).decode()
        )
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(), ()),
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
