import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from parcelstat.session import SESSION_DEFAULTS, TABLE_ROOT_CONF


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="parcelstat-test-")
    builder = (SparkSession.builder.master("local[*]").appName("parcelstat-tests")
               .config("spark.sql.shuffle.partitions", "8"))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set(TABLE_ROOT_CONF, os.path.join(scratch, "tables"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def data_dir_large() -> str:
    return os.path.join(data_root(), "sf0.1")
