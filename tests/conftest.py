from __future__ import annotations

import os
from pathlib import Path

import pytest

from gridlake.operators.joins import BROADCAST_ROWS_SETTING
from gridlake.operators.partitioning import GROUP_ROWS_SETTING
from gridlake.session import build_session
from gridlake.storage.scratch import SHARED_FOLDER_SETTING
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure):
    """Lower thresholds so small inputs exercise the code paths for skewed keys and large tables."""
    configure(
        {
            GROUP_ROWS_SETTING: 6,
            BROADCAST_ROWS_SETTING: 1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 5,
        }
    )


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    """Run the test twice: with the default settings and with `as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def small_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_rows():
    return samples.generate_edge_case_feeds(seed=1)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, odd_rows):
    folder = tmp_path_factory.mktemp("odd")
    samples.write_packed(folder, samples.generate_edge_case_files(odd_rows, seed=1))
    return samples.write_feeds(folder, **odd_rows)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    samples.write_packed(folder, {})
    return samples.write_feeds(folder)
