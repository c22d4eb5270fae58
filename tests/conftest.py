import os
from pathlib import Path

import pytest

from matchmill.session import build_session
from tests.builders import ARROW_SCHEMAS, write_landing_file, write_tables
from tests.compare import JOBS
from tests.hostile import generate_adversarial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a half-hour UTC offset to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the sample data root (three scale factors). Skip dependent tests if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hostile")
    for name, rows in generate_adversarial_tables().items():
        for file_index in range(3):
            write_landing_file(data_dir, name, rows[file_index::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(ARROW_SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def run(spark, tmp_path_factory):
    """Return a function that runs a job by name on the tables passed as keyword arguments."""

    def run_job(name, options=None, **tables):
        return JOBS[name](
            spark,
            write_tables(tmp_path_factory.mktemp("tables"), **tables),
            **(options or {})
        )

    return run_job
