"""Shared fixtures: one local Spark session and the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from screenlytics.catalog import SCHEMAS, Catalog


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("screenlytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def make_catalog(spark: SparkSession, **tables: list[tuple]) -> Catalog:
    """A catalog of small in-memory tables with the declared schemas.

    Tables not given are present and empty.
    """
    frames = {}
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame(rows, schema)
    return Catalog(frames)


def rows_of(df, *cols):
    """Rows as plain tuples, sorted, for order-insensitive comparisons."""
    selected = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in selected.collect()), key=repr)
