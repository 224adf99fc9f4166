import os

import pytest

from tests import golden, tangled
from zipgrove import Registry, Warehouse, build_session, staging


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so use one with a half-hour offset.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    return tangled.write(tmp_path_factory.mktemp("tangled"), seed=1)


@pytest.fixture(scope="session")
def village(spark, tmp_path_factory):
    """Return the two-region golden registry, whose expected results were computed by hand."""
    return Registry.from_parquet(spark, golden.write(tmp_path_factory.mktemp("golden")))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def staged(monkeypatch):
    """Record an (input DataFrame, row count) pair for each DataFrame staged during the test."""
    calls, write_and_read = [], staging.write_and_read

    def write_and_read_spy(df, *args):
        staged_df = write_and_read(df, *args)
        calls.append((df, staged_df.count()))
        return staged_df

    monkeypatch.setattr(staging, "write_and_read", write_and_read_spy)
    return calls
