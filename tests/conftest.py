from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from revisory.session import build_session
from revisory.settings import Setting
from tests import messy
from tests.builders import write_data_dir
from tests.support import configured, get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        # Retry failed tasks once, to mimic task retries on a cluster.
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler: its overhead outweighs the gain on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.retainedStages": "50",
            "spark.sql.ui.retainedExecutions": "40",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Setting | str, object], None]]:
    """Override a session setting for the duration of one test."""
    with ExitStack() as stack:
        yield lambda setting, value: stack.enter_context(
            configured(spark, setting, value)
        )


@pytest.fixture(scope="session")
def stored_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("messy"), **messy.generate_tables(seed=1)
    )


@pytest.fixture(params=["stored_dir", "messy_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
