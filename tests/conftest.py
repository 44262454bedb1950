import os

import pytest

from ledger_audit.operators import lookup, ordered
from ledger_audit.session import build_session
from tests import odd_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths on small inputs: disable broadcasts and slice groups."""
    monkeypatch.setattr(lookup, "BUSY_KEYS", 2)
    monkeypatch.setattr(ordered, "MIN_SLICED_ROWS", 3)
    monkeypatch.setattr(ordered, "MIN_SLICED_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
