import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from flagstone.session import get_session, setting
from tests import odd_rows
from tests.support import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A half-hour offset verifies that UTC days and hours do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("odd"), **odd_rows.MODEL_TABLES, **odd_rows.DATA_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("empty"),
        **odd_rows.MODEL_TABLES,
        **dict.fromkeys(odd_rows.DATA_TABLES, [])
    )


@pytest.fixture(scope="module")
def start_cases(request, spark):
    """Run all selected cases of a parametrized test concurrently, since small jobs spend most of their time waiting.

    Yields a function that takes the test and a callable to run per case, and returns futures keyed by case name.
    """
    with ThreadPoolExecutor(6) as pool:

        def submit_cases(test_func, run_case):
            cases = [
                item
                for item in request.session.items
                if getattr(item, "function", None) is test_func
            ]
            return {
                case.name: pool.submit(run_case, **case.callspec.params)
                for case in cases
            }

        yield submit_cases
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and adaptive partition coalescing."""
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield
