"""Run streaming queries over all available data using the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from freightlens.sources.tables import JobStep, Table
from freightlens.sources.warehouse import Warehouse


def write_stream_to_files(
    stream_df: DataFrame, warehouse: Warehouse, layer: str, name: str
) -> DataFrame:
    """Append the stream to a Parquet directory exactly once and return the directory's full contents."""
    path = warehouse.path(layer, name)
    _run_to_completion(
        stream_df.writeStream.format("parquet").option("path", path),
        warehouse.stream_checkpoint(name),
    )
    return warehouse.spark.read.schema(stream_df.schema).parquet(path)


def process_micro_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, JobStep], None],
    output_mode: str = "append",
) -> None:
    """Call ``apply_batch`` on each micro-batch, checkpointing the stream under ``name``.

    After a restart, the in-flight batch is replayed with the same ``JobStep``, which lets tables detect
    and skip writes that were already committed.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch, batch_id: apply_batch(batch, JobStep(name, batch_id))
    )
    _run_to_completion(
        writer.outputMode(output_mode), warehouse.stream_checkpoint(name)
    )


def write_stream_to_table(
    stream_df: DataFrame,
    warehouse: Warehouse,
    layer: str,
    name: str,
    apply_batch: Callable[[DataFrame, Table, JobStep], None],
    output_mode: str = "append",
) -> DataFrame:
    """Apply each micro-batch to a table and return the table's contents."""
    table = warehouse.table(layer, name)
    process_micro_batches(
        stream_df,
        warehouse,
        name,
        lambda batch, step: apply_batch(batch, table, step),
        output_mode,
    )
    if not table.exists():
        apply_batch(
            warehouse.spark.createDataFrame([], stream_df.schema),
            table,
            JobStep(name, -1),
        )
    return table.read()


def _run_to_completion(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
