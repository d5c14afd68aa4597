import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="marketnest-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("marketnest-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", work)
        .config("marketnest.asOf", "2027-01-01")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def core_export(name: str) -> str:
    """An export without the child and link tables, which the reference SQL doesn't read."""
    root = tempfile.mkdtemp(prefix="core-export-")
    for table in os.listdir(os.path.join(data_root(), name)):
        if table.split(".")[0] not in ("roles", "terms", "job_links", "candidate_records"):
            os.symlink(os.path.join(data_root(), name, table), os.path.join(root, table))
    return root


@pytest.fixture(scope="session")
def sf001() -> str:
    return core_export("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return core_export("odd")


@pytest.fixture(scope="session")
def full_export() -> str:
    return os.path.join(data_root(), "sf0.01")
