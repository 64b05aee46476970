import os

import pytest

from changeflow.operators.histories import MIN_SLICE_ROWS_SETTING
from changeflow.session import CHECKPOINT_SETTING, create_local_session
from changeflow.sources.files import FileSystemClient
from changeflow.sources.lakehouse import Lakehouse
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks once to mimic a cluster.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        # This zone has a DST gap within the test data, which exposes time zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_local_session("changeflow tests", cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse.under(spark, str(tmp_path))


@pytest.fixture
def short_slices(spark):
    """Lower the minimum slice size so short histories are split like hot keys on a cluster."""
    with setting(spark, MIN_SLICE_ROWS_SETTING, "3"):
        yield


@pytest.fixture
def overtake(monkeypatch):
    """Return a function that injects a concurrent write just before the next commit."""
    original_claim = FileSystemClient.claim

    def inject_write(concurrent_write):
        def claim_after_write(*args):
            monkeypatch.setattr(FileSystemClient, "claim", original_claim)
            concurrent_write()
            return original_claim(*args)

        monkeypatch.setattr(FileSystemClient, "claim", claim_after_write)

    return inject_write
