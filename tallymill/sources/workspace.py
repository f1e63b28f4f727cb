"""Temporary storage that is shared by all executors and survives executor loss."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import is_local_mode
from tallymill.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHIPPED_TO = weakref.WeakSet()
_SHIPPING = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return storage.join(
        get_shared_folder(spark), "tallymill", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back to truncate its lineage and avoid recomputation."""
    spark = df.sparkSession
    path = new_temp_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they don't need it installed."""
    package_dir = Path(__file__).parents[1]
    with _SHIPPING:
        if spark.sparkContext in _SHIPPED_TO:
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = f"{new_temp_path(spark, 'code')}.zip"
        storage.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _SHIPPED_TO.add(spark.sparkContext)
