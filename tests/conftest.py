import os
from unittest import mock

import pytest

from farewell.operators import skew
from farewell.session import build_session
from tests.awkward import EdgeCaseTableGenerator
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, all too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables for about a thousand riders."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Directory of realistic tables with enough riders for model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_rows():
    return EdgeCaseTableGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(awkward_rows, tmp_path_factory):
    """Directory in which every table is empty except the saved model."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        churn_model_tree=awkward_rows["churn_model_tree"],
    )


@pytest.fixture(scope="class")
def foreign_session(spark):
    """Simulate an externally configured session, with a time zone that observes DST and ANSI mode disabled."""
    with session_settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.ansi.enabled": False,
        },
    ):
        yield


@pytest.fixture(scope="class")
def as_if_huge(spark):
    """Force large-table code paths on small inputs: disable broadcasts and partition coalescing, and salt hot keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    skew_overrides = {
        "CENSUS_FRACTION": 1.0,
        "HOT_KEY_ROWS": 5,
        "HOT_KEY_TASK_SHARE": 0.01,
        "MAX_MEASURED_BYTES": -1,
    }
    with session_settings(spark, settings), mock.patch.multiple(skew, **skew_overrides):
        yield
