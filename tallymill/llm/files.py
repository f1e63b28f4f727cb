"""Manifest-based atomic commits for binary files that tasks write to a shared folder.

Each task attempt writes to a unique file name and emits that name as a row. Spark commits the rows of
one attempt per task as the folder's manifest, and readers only open the files it lists. Orphaned files
from failed or speculative attempts are therefore never read, and no renames or deletes are needed.
"""

import uuid
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources import storage


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in ``folder`` and return its name and output stream. Must run inside a task."""
    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    return name, file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_random_access(location: str) -> pa.NativeFile:
    """Open a file for random access. On object stores, ``read_at`` issues a range request."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


def write_manifest(manifest: DataFrame, folder: str) -> None:
    """Write the manifest, triggering the tasks that write the files. Fails if a manifest already exists."""
    manifest.write.parquet(storage.join(folder, "manifest"), mode="errorifexists")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and add the full ``path`` of each ``file``."""
    manifest = spark.read.parquet(storage.join(folder, "manifest"))
    return manifest.withColumn(
        "path", F.concat(F.lit(storage.join(folder, "")), "file")
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(location)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path) if parts.scheme else location
    return fs.FileSystem.from_uri(location)
