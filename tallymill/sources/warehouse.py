"""Access to a job's input and output tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.fingerprints import (
    make_write_label,
    fingerprint,
    source_file_id,
)
from tallymill.functions.text import any_of
from tallymill.sources import storage, workspace
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.tables import Table


class InvalidInputError(ValueError):
    """Raised when an input table violates its declared schema or key constraints."""


class Inputs:
    """Input tables, each stored as a Parquet file or optionally partitioned folder named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name].columns).parquet(self._path(name))

    def read_all(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name].columns)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self._path(name)
        if storage.is_file(self.spark, path):
            # The file source accepts a directory or a glob, but not a single file path.
            path = storage.join(self.folder, f"{{{name}.parquet}}")
        return reader.parquet(path)

    def state(self, names: Iterable[str]) -> str:
        """Return a label that changes whenever a file in these tables is added, removed or rewritten."""
        files_df = reduce(
            DataFrame.union,
            (self.read(name).select(source_file_id().alias("file")) for name in names),
        )
        return make_write_label(*files_df.agg(fingerprint("file")).first())

    def validate(self, names: Iterable[str]) -> None:
        """Raise ``InvalidInputError`` if any table fails its schema, not-null or unique key checks."""
        names = list(names)
        errors = [error for name in names for error in self._schema_problems(name)]
        if not errors:
            violations_df = reduce(
                DataFrame.unionByName, map(self._key_problems, names)
            )
            errors = sorted(row.problem for row in violations_df.distinct().collect())
        if errors:
            raise InvalidInputError("; ".join(errors))

    def _schema_problems(self, name: str) -> list[str]:
        actual_types = dict(self.spark.read.parquet(self._path(name)).dtypes)
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')} but should be {expected_type}"
            for column, expected_type in self.read(name).dtypes
            if actual_types.get(column) != expected_type
        ]

    def _key_problems(self, name: str) -> DataFrame:
        """Return a message per row with disallowed nulls and per duplicate key (at most two distinct messages)."""
        schema, df = SCHEMAS[name], self.read(name)
        not_null_columns = schema.key + schema.required
        null_violations_df = df.filter(
            any_of(F.col(column).isNull() for column in not_null_columns)
        ).select(
            F.lit(f"{name} has nulls in {', '.join(not_null_columns)}").alias("problem")
        )
        if not schema.key:
            return null_violations_df
        duplicate_keys_df = df.groupBy(*schema.key).count().filter(F.col("count") > 1)
        return null_violations_df.union(
            duplicate_keys_df.select(
                F.lit(f"{name} repeats its key {', '.join(schema.key)}")
            )
        )

    def _path(self, name: str) -> str:
        return storage.join(self.folder, f"{name}.parquet")


class Outputs:
    """Output tables stored under ``folder``, which defaults to a new folder in the shared workspace."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            workspace.new_temp_path(spark, "output") if folder is None else str(folder)
        )

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def path(self, *names: str) -> str:
        return storage.join(self.folder, *names)
