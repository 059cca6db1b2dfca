"""Shared pytest fixtures."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hourlake.session import using_settings
from hourlake.sinks.lake import Lake
from hourlake.sources.topics import FolderTopic
from tests.support.odd_tables import write_edge_case_tables
from tests.support.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def hadoop_folder(spark, tmp_path):
    """Yield a directory URI that is only accessible through the Hadoop FileSystem API."""
    mount = uuid.uuid4().hex
    with using_settings(
        spark, {f"fs.viewfs.mounttable.{mount}.link./data": tmp_path.as_uri()}
    ):
        yield f"viewfs://{mount}/data"


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"), partitions=2)


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def logs(tmp_path) -> Path:
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    return log_dir


@pytest.fixture
def everything_is_large(monkeypatch) -> None:
    """Lower the broadcast and salting thresholds so small inputs use the large-data code paths."""
    monkeypatch.setattr("hourlake.operators.frames.BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr("hourlake.operators.frames.BROADCAST_BYTE_LIMIT", 0)
    monkeypatch.setattr("hourlake.operators.salting.ROWS_PER_SALT", 3)
