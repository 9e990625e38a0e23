import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from ledgerloom.session import build_session
    session = build_session("local[4]", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_root(spark, tmp_path):
    spark.conf.set("ledgerloom.store.root", str(tmp_path / "store"))
    yield str(tmp_path / "store")
    spark.conf.unset("ledgerloom.store.root")
