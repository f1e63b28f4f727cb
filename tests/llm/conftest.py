from collections.abc import Callable, Iterator
from types import ModuleType

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.workspace import materialize
from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def bounded_batches(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches so that groups and chunks cross batch boundaries, as they do on large inputs."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        yield


@pytest.fixture
def stored_by(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[ModuleType], dict[str, DataFrame]]:
    """Return a function that spies on a module's ``materialize`` calls, capturing the latest DataFrame per prefix."""

    def spy_on_materialize(module: ModuleType) -> dict[str, DataFrame]:
        materialized = {}

        def materialize_and_record(df: DataFrame, prefix: str) -> DataFrame:
            materialized[prefix] = materialize(df, prefix)
            return materialized[prefix]

        monkeypatch.setattr(module, "materialize", materialize_and_record)
        return materialized

    return spy_on_materialize
