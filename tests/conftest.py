"""Fixtures shared by all tests."""

import os
import uuid
from pathlib import Path

import pytest

from chatmere import build_session
from chatmere.sinks.lake import Lake
from chatmere.sources.datasets import Datasets
from tests.made_up import write_empty_datasets, write_edge_case_datasets
from tests.plain_avro import ReferenceRegistry


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("chatmere-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, data_dir):
    return write_edge_case_datasets(tmp_path_factory.mktemp("odd"), data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, data_dir):
    return write_empty_datasets(tmp_path_factory.mktemp("empty"), data_dir)


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def plain(data_dir):
    return ReferenceRegistry(data_dir)


@pytest.fixture(scope="session")
def registry(spark, data_dir):
    return Datasets(spark, data_dir).registry()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), f"test_{uuid.uuid4().hex}")
