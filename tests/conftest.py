import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from shardmill.session import build_session
from tests.support.messy_register import write_messy_register

# Each example runs a Spark job, so property tests use a few examples with many rows each and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large, fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Retry a failed task once to mimic task retries on a cluster.
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    register_dir = tmp_path_factory.mktemp("messy")
    write_messy_register(register_dir, seed=1)
    return str(register_dir)


@pytest.fixture(scope="session", params=["sample", "messy"])
def data_dir(request) -> str:
    """Return the path to the sample register, or to a small register of mostly edge-case values."""
    if request.param == "messy":
        return request.getfixturevalue("messy_dir")
    return str(request.getfixturevalue("test_data") / "sf0.01")
