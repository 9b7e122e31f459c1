from contextlib import chdir

import pytest

from recordhub.session import build_session
from recordhub.sinks.store import TableStore
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession configured to expose accidental dependencies on the environment.

    The session time zone has daylight saving and a half-hour offset, and Python workers cannot
    import the package from the working directory. Failed tasks are retried, as on a cluster.
    """
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.driver.memory": "6g",
    }
    with chdir(work_dir):
        session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
