import os
from pathlib import Path

import pytest

from skyledger.session import build_session
from skyledger.sources.database import Table
from tests.support import force_large_data_paths, spy_on_saved_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to a test dataset with a few thousand sources."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    """Return the path to a test dataset with a few hundred sources."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["small", "large"])
def either_scale(request, settings, monkeypatch):
    """Run a test twice: with default size thresholds, then with low ones that force the large-data code paths."""
    if request.param == "large":
        settings(
            force_large_data_paths(monkeypatch)
            | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        )
    return request.param


@pytest.fixture
def saved_plans(monkeypatch):
    """Capture the query plan of every DataFrame the test writes or checkpoints."""
    plans = []
    spy_on_saved_plans(monkeypatch, plans.append)
    return plans


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes a named table's next write crash after writing its files but before committing."""
    tables_to_fail = set()
    original_commit = Table._commit

    def failing_commit(table, version):
        name = table.folder.uri.rsplit("/", 1)[-1]
        if name in tables_to_fail and any(
            part.startswith("rows-") for part in version.parts
        ):
            tables_to_fail.remove(name)
            raise InterruptedError(f"stopped before committing {name}")
        original_commit(table, version)

    monkeypatch.setattr(Table, "_commit", failing_commit)
    return tables_to_fail.add
