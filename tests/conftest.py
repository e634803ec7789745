"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager

import pytest

from storesift.functions import markup
from storesift.session import build_session
from storesift.sources.folders import Folder
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone far from UTC to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor such as `sf0.01` to its sample data directory."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_dir, odd_dir):
    """Parametrize a test over the sample tables and the synthetic edge-case tables."""
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing so small tables span multiple partitions, like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def small_page_batches(monkeypatch):
    """Fail any task that sends more than 5 MB of pages to Python in a single batch."""
    original_read_pages = markup.read_pages

    def read_pages_with_size_check(pages, field):
        if pages.nbytes > 5 << 20:
            raise MemoryError(f"{pages.nbytes} bytes in one batch")
        return original_read_pages(pages, field)

    monkeypatch.setattr(markup, "read_pages", read_pages_with_size_check)


@pytest.fixture
def plain_spark(spark):
    """Return a session that uses Spark's default Arrow batch size."""
    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    return session


@pytest.fixture
def stop_before(monkeypatch):
    """Inject a failure between writing and publishing to a folder, and expect the job to raise."""
    original_publish = Folder.publish

    @contextmanager
    def inject_failure(folder_name):
        @contextmanager
        def publish_or_fail(folder, name):
            with original_publish(folder, name) as staging_path:
                yield staging_path
                if folder.path.endswith(f"/{folder_name}"):
                    raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "publish", publish_or_fail)
            yield

    return inject_failure
