import os
from contextlib import ExitStack

import pytest

from ordertide.session import build_session, tuned
from tests import odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session with a non-UTC time zone to expose any dependence on local time."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()
    # The JVM retains the streaming callbacks, which keeps everything the tests imported in memory.
    session.sparkContext._gateway.gateway_property.pool.clear()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_rows.write_tables(
        tmp_path_factory.mktemp("odd"), odd_rows.generate_tables()
    )


@pytest.fixture
def settings(spark):
    """Override Spark SQL settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(tuned(spark, overrides))
