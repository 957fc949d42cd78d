import os
from pathlib import Path

import pytest

from tests.movement import ABOVE_BROADCAST_THRESHOLD_CONF
from tests.samples import generate_dirty_tables, write_source
from tests.support import LARGE_INPUT_CONF, settings
from tillhouse.runtime.session import session_builder
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.warehouse import Warehouse

# On tiny tables the JVM's optimising compiler costs more time than it saves.
C1_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tillhouse-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", C1_JIT_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # A time zone with DST exposes expressions that shift timezone-naive timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("dirty"), generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def dirty(spark, dirty_dir) -> SourceFolder:
    return SourceFolder(spark, dirty_dir)


@pytest.fixture(params=["sample", "dirty"])
def any_source(request, spark, data_dir, dirty) -> SourceFolder:
    return (
        SourceFolder(spark, str(data_dir / "sf0.01"))
        if request.param == "sample"
        else dirty
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths on small tables: no broadcasts, salted joins, many ranges."""
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    with settings(spark, LARGE_INPUT_CONF if request.param == "large" else {}):
        yield


@pytest.fixture
def past_threshold(spark):
    """Simulate inputs above the broadcast threshold whose lookup tables still fit in memory."""
    with settings(spark, ABOVE_BROADCAST_THRESHOLD_CONF):
        yield
