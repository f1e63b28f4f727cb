"""Published tables: a versioned directory layout that makes plain Parquet writes atomic.

Overwriting a Parquet directory deletes the old rows before the new ones are written. Instead, every write
goes to a new numbered directory and is committed once Spark writes its ``_SUCCESS`` marker there::

    000001-full
    000002-append--2022-09-06
    000003-days.extraction_date
    000004-upsert.product_id.sku_id--batch-17

The current state is the latest ``full`` version with all later changes applied. A ``days`` version has one
partition per date, which replaces that date's earlier rows. Nothing is ever deleted, so an interrupted
write leaves the table unchanged and every earlier version stays readable. Concurrent writers are not supported.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.dates import DateRange
from tallymill.operators.dedupe import top_n_per_key
from tallymill.operators.joins import join_null_safe
from tallymill.operators.mutations import align_columns, delete_where
from tallymill.sources import storage

MAX_LIVE_VERSIONS = 512

_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<change>full|append|range\.\w+(?:\.\d{4}-\d\d-\d\d){2}|days\.\w+|upsert(?:\.\w+)+)"
    r"(?:--(?P<label>[\w-]+))?"
)


@dataclass(frozen=True)
class Version:
    """Metadata for one table write, parsed from its directory name."""

    folder: str
    number: int
    change: str
    label: str | None

    @classmethod
    def parse(cls, folder: str) -> "Version | None":
        name_match = _VERSION_FOLDER_PATTERN.fullmatch(folder)
        return name_match and cls(
            folder, int(name_match["number"]), name_match["change"], name_match["label"]
        )


class Table:
    """A published table. Each write reads back and returns the updated table.

    The first write of any kind creates the table. A write can take a ``label``, such as a run date
    or batch number, as an idempotency key. Repeating a committed write with the same label is a
    no-op, which lets jobs resume and streams replay batches safely.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._schemas: dict[int, StructType] = {}
        self._known_finished: set[Version] = set()

    def exists(self) -> bool:
        return bool(self.live_versions())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.labelled(label) is not None

    def labelled(self, label: str) -> Version | None:
        return next(
            filter(
                self._finished,
                (version for version in self._attempts() if version.label == label),
            ),
            None,
        )

    def days_of(self, version: Version) -> dict[date, str]:
        """Return a version's partition paths, keyed by date."""
        partition_dirs = (
            name
            for name in storage.list_dir(self.spark, self.location(version))
            if "=" in name
        )
        return {
            date.fromisoformat(name[-10:]): storage.join(self.location(version), name)
            for name in partition_dirs
        }

    def location(self, version: Version) -> str:
        return storage.join(self.path, version.folder)

    def live_versions(self, as_of: int | None = None) -> list[Version]:
        """Return the versions in the current snapshot, or the snapshot at version ``as_of``, oldest first."""
        versions = []
        for version in reversed(self._attempts()):
            if (as_of is None or version.number <= as_of) and self._finished(version):
                versions.append(version)
                if version.change == "full":
                    break
        return versions[::-1]

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot at version ``as_of``. Later writes do not affect the result."""
        versions = self.live_versions(as_of)
        if not versions or versions[0].change != "full":
            raise FileNotFoundError(
                f"no finished full version of a table at {self.path}"
            )
        reader = self.spark.read.schema(self._schema(versions[0]))
        df = reader.parquet(self.location(versions[0]))
        for change, version_group in groupby(
            versions[1:], key=lambda version: version.change
        ):
            version_group = list(version_group)
            paths = [self.location(version) for version in version_group]
            match change.split("."):
                case ["days", column]:
                    if latest_partitions := {
                        day: folder
                        for version in version_group
                        for day, folder in self.days_of(version).items()
                    }:
                        options = {
                            "basePath": self.path,
                            "ignoreInvalidPartitionPaths": True,
                        }
                        replacement_rows = (
                            self.spark.read.schema(df.schema)
                            .options(**options)
                            .parquet(*latest_partitions.values())
                        )
                        df = delete_where(
                            df, F.col(column).isin(*latest_partitions)
                        ).unionByName(replacement_rows)
                case ["range", column, start_date, end_date]:
                    date_range = DateRange(
                        date.fromisoformat(start_date), date.fromisoformat(end_date)
                    )
                    df = delete_where(df, date_range.covers(column)).unionByName(
                        reader.parquet(paths[-1])
                    )
                case ["upsert", *keys]:
                    latest_rows = top_n_per_key(
                        reader.parquet(*paths), keys, [_version_number().desc()]
                    )
                    df = join_null_safe(
                        df, latest_rows.select(keys), keys, "left_anti"
                    ).unionByName(latest_rows)
                case _:
                    df = df.unionByName(reader.parquet(*paths))
        return df

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        *,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(df, "full", label, partition_by)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows, matching columns by name and filling missing columns with null."""
        return self._write(df, "append", label)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> DataFrame:
        """Upsert one row per key, replacing any existing rows with the same key."""
        return self._write(df, ".".join(["upsert", *keys]), label)

    def rewrite_days(
        self,
        df: DataFrame,
        column: str,
        days: Collection[date],
        label: str | None = None,
    ) -> DataFrame:
        """Overwrite only the given date partitions of an existing table with the matching rows from ``df``.

        A date with no rows in ``df`` ends up empty. If ``days`` is empty, only the label (if any) is recorded.
        """
        if not self.exists() or (not days and label is None):
            return self.read()
        return self._write(
            df.filter(F.col(column).isin(list(days))),
            f"days.{column}",
            label,
            column,
            days,
        )

    def is_fragmented(self) -> bool:
        """Return whether the deltas together exceed the full version in size, or there are too many live versions."""
        sizes = [
            storage.size(self.spark, self.location(version))
            for version in self.live_versions()
        ]
        return len(sizes) > MAX_LIVE_VERSIONS or sum(sizes[1:]) > sum(sizes[:1])

    def _write(
        self,
        df: DataFrame,
        change: str,
        label: str | None,
        column: str | None = None,
        days: Collection[date] = (),
    ) -> DataFrame:
        if label is not None and self.has(label):
            return self.read()
        base_versions = [] if change == "full" else self.live_versions()
        version_number = (
            max((version.number for version in self._attempts()), default=0) + 1
        )
        version = Version.parse(
            f"{version_number:06d}-{change if base_versions else 'full'}"
            + ("" if label is None else f"--{label}")
        )
        if version is None:
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-', not {label!r}"
            )
        if base_versions:
            df = align_columns(df, self._schema(base_versions[0]))
        # An overwritten date needs a partition directory even if it has no rows.
        for day in days:
            storage.write_bytes(
                self.spark,
                storage.join(self.location(version), f"{column}={day}", "_REPLACED"),
                b"",
            )
        writer = (
            df.write
            if column is None
            else df.hint("rebalance", column).write.partitionBy(column)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(
            self.location(version), mode="append" if days else "errorifexists"
        )
        self._schemas[version_number] = df.schema
        return self.read()

    def _attempts(self) -> list[Version]:
        versions = (
            Version.parse(folder) for folder in storage.list_dir(self.spark, self.path)
        )
        return sorted(filter(None, versions), key=lambda version: version.number)

    def _finished(self, version: Version) -> bool:
        marker = storage.join(self.location(version), "_SUCCESS")
        if version not in self._known_finished and storage.exists(self.spark, marker):
            self._known_finished.add(version)
        return version in self._known_finished

    def _schema(self, version: Version) -> StructType:
        if version.number not in self._schemas:
            self._schemas[version.number] = self.spark.read.parquet(
                self.location(version)
            ).schema
        return self._schemas[version.number]


def _version_number() -> Column:
    """Extract the version number from each row's source file path."""
    return F.regexp_extract("_metadata.file_path", r"/(\d+)-[^/]+/[^/]+$", 1).cast(
        "bigint"
    )
