"""Shared fixtures: the Spark session, sample feeds, and feeds built from test rows."""

import os
from itertools import count
from pathlib import Path

import pytest

from tests.support import write_feed
from trayline.session import build_session
from trayline.sources.feeds import Feeds
from trayline.sources.files import FileStore
from trayline.sources.schemas import FEED_SCHEMAS
from trayline.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Create the shared session in a non-UTC time zone with DST, since results must not depend on the zone."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample feeds at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_feeds(spark, tmp_path):
    """Write the given rows to a new feed directory, leaving all other feeds empty."""
    counter = count()

    def write_feeds(**rows_by_feed):
        feed_dir = tmp_path / f"feeds-{next(counter)}"
        for name in FEED_SCHEMAS:
            write_feed(name, rows_by_feed.get(name, []), feed_dir / f"{name}.parquet")
        return Feeds(spark, str(feed_dir))

    return write_feeds


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stored_files(tmp_path):
    """List all paths in the test warehouse."""
    return lambda: set((tmp_path / "warehouse").rglob("*"))


@pytest.fixture
def query(spark, make_feeds):
    """Run a job on the given rows without a persistent warehouse."""
    return lambda job, **rows_by_feed: job(spark, make_feeds(**rows_by_feed).folder)


@pytest.fixture
def run(spark, make_feeds, warehouse):
    """Run a job on the given rows against the test warehouse. Non-feed keyword arguments are passed to the job."""

    def run_job(job, **kwargs):
        rows_by_feed = {
            name: kwargs.pop(name) for name in FEED_SCHEMAS if name in kwargs
        }
        return job(spark, make_feeds(**rows_by_feed).folder, warehouse.folder, **kwargs)

    return run_job


@pytest.fixture
def stop_before(monkeypatch):
    """Run an action and inject a failure just before it commits to the given table."""

    def run_with_failure(table, action):
        original_publish = FileStore.publish_text

        def publish_or_fail(store, relative_path, text):
            if relative_path.startswith(f"{table}/"):
                raise InterruptedError(f"stopped before {table}")
            original_publish(store, relative_path, text)

        with monkeypatch.context() as patch:
            patch.setattr(FileStore, "publish_text", publish_or_fail)
            with pytest.raises(Exception, match=f"stopped before {table}"):
                action()

    return run_with_failure
