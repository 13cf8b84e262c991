import tempfile

import pytest

from breachwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="breachwatch-tests", shuffle_partitions=4)
    sc = session.sparkContext
    sc.setLogLevel("ERROR")
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="breachwatch-tests-"))
    yield session


@pytest.fixture()
def workspace(spark):
    """A fresh folder for published tables, below the session's checkpoint root."""
    from breachwatch.session import job_workspace

    return job_workspace(spark, "tests")
