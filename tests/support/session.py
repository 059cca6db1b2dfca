"""Spark session and sample data helpers for the tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


def start_session(warehouse_dir: Path) -> SparkSession:
    """Start a local session with task retries. The time zone is non-UTC because results must not assume UTC."""
    spark = (
        SparkSession.builder.master("local[4, 2]")
        .appName("hourlake tests")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(warehouse_dir))
        # Performance only: these two speed up Column construction and avoid recompiling for each stream.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_tables_dir(scale_factor: str) -> str:
    """Return the sample tables directory for a scale factor such as ``sf0.01``."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(data_dir) / scale_factor)
