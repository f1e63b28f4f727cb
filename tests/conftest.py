from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tallymill.session import get_local_session
from tallymill.sources.tables import Table
from tests.rough_data import write_dirty_copy
from tests.support import (
    NO_BROADCAST_SETTINGS,
    Stopped,
    get_physical_plan,
    get_sample_folder,
    settings,
)


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    session = get_local_session(
        settings={
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_sample() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def rough_sample(sample: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(sample), folder)
    return str(folder)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def scans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[list[str]]:
    """Capture the ``FileScan`` lines from the physical plan of each subsequent collect or write."""
    scan_lines = []

    def spy_on(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def record_scans(target, *args, **kwargs):
            df = target._df if cls is DataFrameWriter else target
            scan_lines.extend(
                line
                for line in get_physical_plan(df).splitlines()
                if "FileScan" in line
            )
            return original_method(target, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, record_scans)

    for method_name in "collect", "toArrow":
        spy_on(type(spark.range(0)), method_name)
    for method_name in "parquet", "json":
        spy_on(DataFrameWriter, method_name)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield scan_lines


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a function that injects a ``Stopped`` exception just before or after one write to the named table."""
    original_write = Table._write

    def inject_failure(name: str, *, after: bool = False, skip: int = 0) -> None:
        failure_schedule = iter([False] * skip + [True])

        def write_or_fail(table: Table, *args):
            if not (table.path.endswith(f"/{name}") and next(failure_schedule, False)):
                return original_write(table, *args)
            if after:
                original_write(table, *args)
            raise Stopped(name)

        monkeypatch.setattr(Table, "_write", write_or_fail)

    return inject_failure
