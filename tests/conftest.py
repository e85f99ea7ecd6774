import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(name: str) -> str:
    """A folder of the test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from timeledger.session import build_session

    existing = SparkSession.getActiveSession()
    checkpoint = None
    if existing is None:
        probe = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").getOrCreate()
        if not probe.conf.get("spark.checkpoint.dir", None):
            checkpoint = tempfile.mkdtemp(prefix="timeledger-tests-")
            probe.conf.set("spark.checkpoint.dir", checkpoint)
    session = build_session("local[4]", app="timeledger-tests", shuffle_partitions=4, checkpoint_dir=checkpoint)
    session.sparkContext.setLogLevel("ERROR")
    yield session
