import os

import pytest

from custlens import build_session
from tests.shops import generate_edge_case_shop, write_shop_tables

# Tests read only task metrics from the event log, and these events would make it very large.
EXCLUDED_LOG_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


def shared_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_LOG_EVENTS),
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """Return the path to the smallest shared test dataset."""
    return shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_shop() -> str:
    return shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("odd_shop"), generate_edge_case_shop()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("empty_shop"), {})


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def setting(spark):
    """Override the session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
