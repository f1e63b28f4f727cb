"""Sinks that write streaming DataFrames to output tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallymill.operators.joins import join_null_safe
from tallymill.sources import storage
from tallymill.sources.warehouse import Outputs


def run_available_now(
    writer: DataStreamWriter, outputs: Outputs, checkpoint_name: str
) -> None:
    """Process all available files, resuming from the named checkpoint."""
    checkpointed_writer = writer.option(
        "checkpointLocation", _checkpoint_path(outputs, checkpoint_name)
    )
    query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the stream's schema, for use when no files have arrived yet."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema)


def overwrite_from_stream(
    aggregate_df: DataFrame, outputs: Outputs, table_name: str
) -> DataFrame:
    """Overwrite a table with a small streaming aggregate after each micro-batch, and return its contents."""
    table = outputs.table(table_name)

    def overwrite_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df)

    run_available_now(
        aggregate_df.writeStream.outputMode("complete").foreachBatch(overwrite_batch),
        outputs,
        table_name,
    )
    return table.read() if table.exists() else create_empty_batch(aggregate_df)


def upsert_from_stream(
    stream_df: DataFrame,
    outputs: Outputs,
    table_name: str,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None,
) -> DataFrame:
    """Upsert a large aggregate into a table with one row per key, and return its contents.

    Streaming aggregates use the state store, so each micro-batch writes its updated keys without reading the table.
    If Spark has no suitable streaming aggregate, ``merge_fn`` computes the updates from the micro-batch and the
    existing rows for its keys (``None`` if the table doesn't exist yet). ``merge_fn`` must be idempotent.
    The table is compacted only once its accumulated changes outgrow the base data.
    """
    table = outputs.table(table_name)
    if (
        merge_fn is None
        and table.exists()
        and not storage.exists(outputs.spark, _checkpoint_path(outputs, table_name))
    ):
        # Restarting with empty state would let late rows overwrite newer rows in the table.
        raise FileNotFoundError(
            f"the checkpoint of {table.path} is gone; rebuild the table in a new folder"
        )

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        if merge_fn is None:
            return batch_df
        existing_df = (
            join_null_safe(table.read(), batch_df.select(*keys), keys, "left_semi")
            if table.exists()
            else None
        )
        return merge_fn(batch_df, existing_df)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = table.upsert(compute_updates(batch_df), keys)
        if table.is_fragmented():
            table.replace(merged_df)

    # Spark can't resume a stateless query from a stateful checkpoint, so each mode uses its own.
    checkpoint_name = table_name if merge_fn is None else f"{table_name}-files"
    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        outputs,
        checkpoint_name,
    )
    return (
        table.read()
        if table.exists()
        else compute_updates(create_empty_batch(stream_df))
    )


def _checkpoint_path(outputs: Outputs, name: str) -> str:
    return outputs.path("checkpoints", name)
