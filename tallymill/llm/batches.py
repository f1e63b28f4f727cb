"""Arrow batch utilities for Spark tasks: limiting batch size, iterating over groups and creating NumPy views."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tallymill.sources.workspace import ship_package

# Intermediate arrays use roughly 20 times as much memory as the input text.
BATCH_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def utf8(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged array with one row of UTF-8 bytes per text."""
        binary = texts.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one number or boolean per value."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(non_empty), np.result_type(weights, np.int64))
        sums[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(values)
        )


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def split_batches(
    batches: Batches, limit: int = BATCH_BYTES, column: str = "text"
) -> Batches:
    """Split batches on row boundaries so that each holds at most ``limit`` bytes of ``column``, plus one row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [*run_starts(cumulative_bytes // limit), len(cumulative_bytes)]
        ):
            yield batch.slice(start, end - start)


def split_text_batches(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[pa.Array]:
    return (
        batch["text"]
        for batch in split_batches([pa.record_batch([texts], ["text"])], limit)
    )


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    ship_package(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def make_arrow_udf(
    rows: DataFrame, return_type: DataType | str
) -> Callable[[Callable], Callable[..., Column]]:
    """Ship the package to the executors and return an ``arrow_udf`` decorator for use on ``rows``."""
    ship_package(rows.sparkSession)
    return F.arrow_udf(return_type)


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[Batches], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Stream each group of rows, sorted by ``order``, through ``work``. The key must be numeric and non-null.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch. Set ``tasks`` for small but
    compute-heavy inputs, which Spark would otherwise coalesce into a single partition.
    """
    partitioned_df = (
        rows.repartition(key) if tasks is None else rows.repartition(tasks, key)
    )
    return _map_partitioned_groups(partitioned_df, key, work, schema, order)


def map_shards(
    rows: DataFrame,
    shards: int,
    work: Callable[[Batches], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Like ``map_groups``, but run one task per large group, keyed by the zero-based int column ``shard``.

    Hash partitioning would assign several shards to some tasks. They would be sent to Python in one batch,
    and the executor holds several off-heap copies of that batch.
    """
    return _map_partitioned_groups(
        rows.repartitionById(shards, "shard"), "shard", work, schema, order
    )


def _map_partitioned_groups(
    partitioned_df: DataFrame,
    key: str,
    work: Callable[[Batches], Iterable[Columns]],
    schema: str,
    order: Sequence[str],
) -> DataFrame:
    def split_by_key(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise([*run_starts(keys), len(keys)]):
                yield keys[start], batch.slice(start, end - start)

    def process_groups(batches: Batches) -> Iterator[Columns]:
        for _, group in groupby(
            split_by_key(batches), key=lambda keyed_batch: keyed_batch[0]
        ):
            yield from work(batch for _, batch in group)

    return map_batches(
        partitioned_df.sortWithinPartitions(key, *order), process_groups, schema
    )
