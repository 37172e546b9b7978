"""Readers for input tables stored at ``<data_dir>/<name>.parquet``, as a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from freightlens.schemas import INPUT_TABLES, to_ddl
from freightlens.session import create_literal_df

# Approximate micro-batch size when processing a backlog. Bounds the work lost if the stream is interrupted.
BYTES_PER_BATCH = 2**39


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that processes each file once, limiting micro-batches by file count if given, else by bytes.

    ``maxFileAge`` is raised because Spark by default skips files over a week older than the newest one seen,
    which is common in backfills.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.options(maxFileAge="36500d", **rate_limit)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. Files are listed eagerly, so all derived DataFrames see the same snapshot."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_input_or_empty(
    spark: SparkSession, data_dir: str | None, name: str
) -> DataFrame:
    """Read an input table, or return an empty DataFrame with its schema if ``data_dir`` is not set."""
    return (
        read_input(spark, data_dir, name)
        if data_dir
        else create_literal_df(spark, [], INPUT_TABLES[name])
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that processes each file once."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        to_ddl(INPUT_TABLES[name])
    )
    # The file stream source accepts a single file only through a glob pattern, so wrap the name in braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
