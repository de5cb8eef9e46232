import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from covershift.session import CHECKPOINT_SETTING, session_builder
from covershift.sources.store import BUCKETS_SETTING
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.running import large_data_paths

pytest.register_assert_rewrite("tests.comparison")

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    max_examples=8,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("covershift-tests")
        .master("local[*]")
        .config("spark.driver.memory", "3g")
        # Without its native library, Hadoop spawns a process for every file and checksum it writes.
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.default.parallelism", "2")
        .config("spark.buffer.pageSize", "1m")
        .config(BUCKETS_SETTING, "3")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
