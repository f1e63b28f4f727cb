"""Archive of raw review responses, stored as JSON files partitioned by ``run_date``."""

import re
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallymill.functions.documents import parse_array
from tallymill.functions.fingerprints import source_file_id
from tallymill.operators.skew import apply_with_skew_split, join_skewed
from tallymill.sources import storage
from tallymill.sources.schemas import SCHEMAS

_SCHEMA = SCHEMAS["review_responses"].columns
_PART_FILE_PATTERN = r"/part-\d+-[0-9a-f-]{36}[.-]c\d+\.json$"
# The envelope field that wraps every payload from the service.
_RESPONSE_BODY_FIELD = "showapi_res_body"


class ResponseArchive:
    """An append-only, deduplicated archive of responses in JSON Lines or JSON array files.

    Malformed records are skipped on read and reported by ``unreadable``. Bare service payloads without
    the response metadata fields fail the read, because they belong to a different archive format.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def append(
        self,
        responses: DataFrame,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append responses that are not yet archived, optionally filtered by ``filter_fn``.

        Rerunning after an interruption appends the remaining responses. Each date partition gets one
        new file, except for skewed dates, which are written by multiple tasks.
        """
        unarchived = self._unfiled(responses)
        new_responses = apply_with_skew_split(
            responses, ["run_date"], lambda subset: subset.gather(unarchived).distinct()
        )
        (
            filter_fn(new_responses)
            .write.partitionBy("run_date")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            # Tasks commit files directly, so an interrupted job leaves none for the next job to commit as duplicates.
            .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
            .json(self.path, mode="append")
        )

    def read(self, run_date: date | None = None) -> DataFrame:
        """Read all archived responses, or only those for ``run_date`` without listing other partitions."""
        return self.read_with_files(run_date).drop("file")

    def read_with_files(self, run_date: date | None = None) -> DataFrame:
        """Like ``read``, but include each response's source file ID as ``file``. Filtering on it prunes files."""
        return _filter_responses(self._records(run_date))

    def unreadable(self) -> DataFrame:
        """Return the ``path`` of each file with malformed records and the ``count`` of those records."""
        return (
            self._records(None)
            .filter(F.col("response_id").isNull())
            .groupBy("path")
            .count()
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the archive as a streaming file source."""
        options = (
            {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
        )
        part_records, external_records = (
            read(self.spark.readStream.options(**options), self.path)
            for read in (_read_part_files, _read_external_files)
        )
        return _filter_responses(part_records.unionByName(external_records)).drop(
            "file"
        )

    def _records(self, run_date: date | None) -> DataFrame:
        path = (
            self.path
            if run_date is None
            else storage.join(self.path, f"run_date={run_date.isoformat()}")
        )
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame(
                [], f"{_SCHEMA}, is_bare boolean, file bigint, path string"
            )
        part_records = _read_part_files(
            self.spark.read.option("basePath", self.path), path
        )
        if all(
            re.search(_PART_FILE_PATTERN, file) for file in part_records.inputFiles()
        ):
            return part_records
        return part_records.unionByName(_read_external_files(self.spark.read, path))

    def _unfiled(self, responses: DataFrame) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return responses
        # Duplicates of a response share its run date, so earlier partitions can be pruned.
        archived = self.read().filter(
            F.col("run_date") >= responses.agg(F.min("run_date")).scalar()
        )
        return join_skewed(
            responses, archived.select("response_id"), ["response_id"], "left_anti"
        )


def read_whole_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively read each file as a row with ``text``, ``path``, ``file`` and ``day`` (the last date in its path)."""
    return reader.text(folder, wholetext=True, recursiveFileLookup=True).select(
        *_text_and_source_columns()
    )


def read_file_lines(reader: DataFrameReader, folder: str) -> DataFrame:
    """Like ``read_whole_files``, but return one row per non-blank line. Large files are split across tasks.

    ``block`` is the start offset of the line's file split, and ``line`` increments by one within a block.
    """
    lines = reader.text(folder, recursiveFileLookup=True).filter(
        F.make_valid_utf8("value").rlike(r"[^ \t]")
    )
    block_start = F.col("_metadata.file_block_start").alias("block")
    return lines.select(
        *_text_and_source_columns(),
        block_start,
        F.monotonically_increasing_id().alias("line"),
    )


def _text_and_source_columns() -> list[Column]:
    path = F.col("_metadata.file_path")
    return [
        F.ltrim(F.make_valid_utf8("value"), F.lit("\N{BYTE ORDER MARK}")).alias("text"),
        F.regexp_extract(path, r".*(\d{4}-\d\d-\d\d)", 1).try_cast("date").alias("day"),
        source_file_id().alias("file"),
        path.alias("path"),
    ]


def _read_part_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read the part files written by ``append``. They are JSON Lines, so large files are split across tasks."""
    source_columns = {
        "is_bare": F.lit(False),
        "file": source_file_id(),
        "path": F.col("_metadata.file_path"),
    }
    return (
        reader.schema(_SCHEMA)
        .json(folder)
        .withColumns(source_columns)
        .filter(F.col("path").rlike(_PART_FILE_PATTERN))
    )


def _read_external_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read all other files, each as one JSON array (possibly multiline) or as one response or array per line."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    line_records = F.flatten(
        F.transform(lines, lambda line: F.coalesce(parse_array(line), F.array(line)))
    )
    records = F.transform(
        F.coalesce(parse_array(F.col("text")), line_records),
        lambda text: F.from_json(text, f"{_SCHEMA}, {_RESPONSE_BODY_FIELD} string"),
    )
    return (
        read_whole_files(reader, folder)
        .filter(~F.col("path").rlike(_PART_FILE_PATTERN))
        .select(F.inline(records), "day", "file", "path")
        .withColumns(
            {
                "run_date": F.coalesce("run_date", "day"),
                "is_bare": F.col(_RESPONSE_BODY_FIELD).isNotNull(),
            }
        )
        .drop("day", _RESPONSE_BODY_FIELD)
    )


def _filter_responses(records: DataFrame) -> DataFrame:
    bare_payload_error = F.raise_error(
        F.concat(
            "path",
            F.lit(" holds bare service answers; read it with import_bare_archive"),
        )
    )
    is_response = F.when(F.col("response_id").isNotNull(), True).when(
        F.col("is_bare"), bare_payload_error
    )
    return records.filter(is_response).drop("is_bare", "path")
