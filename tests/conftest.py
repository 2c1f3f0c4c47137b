import os

import pytest

from tests.expected import ExpectedResults
from tests.helpers import NO_BROADCAST_CONF, NO_TASK_MEMORY_CONF, configured
from tests.made_up_data import write_edge_case_tables
from tripleshard.session import create_local_session

EXCLUDED_LISTENER_EVENTS = [
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerStageSubmitted",
    "SparkListenerJobStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        # Prevent Python workers from importing the package, to match a real cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_LISTENER_EVENTS),
    }
    session = create_local_session(
        4, "6g", conf, scratch=str(tmp_path_factory.mktemp("scratch"))
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def odd(odd_dir):
    return ExpectedResults(odd_dir)


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"])
def either_join(spark, request):
    """Run a test once with broadcast joins and once with salted shuffle joins."""
    with configured(spark, request.param):
        yield


@pytest.fixture(params=[{}, NO_TASK_MEMORY_CONF], ids=["in_tasks", "by_joins"])
def either_method(spark, request):
    """Run a test once with class-level computation in task memory and once with the join-based fallback."""
    with configured(spark, request.param):
        yield
