"""Bronze ingestion: load each landing line exactly once, with its source file and ingestion timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.ranking import with_row_numbers
from freightlens.schemas import BOOKING_FIELDS
from freightlens.session import stage
from freightlens.sources.landing import (
    is_blank_line,
    prepare_landing_dir,
    parse_bookings,
    stream_lines,
)
from freightlens.sources.warehouse import Warehouse
from freightlens.streaming.runner import write_stream_to_files

BRONZE_TABLE = "bronze_bookings"
BRONZE_COMMENT = "Every line that senders delivered, with its file and load time."


def to_bronze_rows(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank line into a bronze row, preserving the text of malformed lines in ``corrupt_record``."""
    return parse_bookings(lines_df.filter(~is_blank_line())).select(
        *BOOKING_FIELDS,
        F.when(~F.col("is_object"), F.col("line_text")).alias("corrupt_record"),
        "source_file",
        F.current_timestamp().alias("ingest_ts"),
    )


def ingest_landing(
    landing_dir: str, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Append new files from the landing directory to bronze and return the bronze table."""
    lines_df = stream_lines(warehouse.spark, landing_dir, files_per_batch)
    return write_stream_to_files(
        to_bronze_rows(lines_df), warehouse, "bronze", BRONZE_TABLE
    )


def bronze_to_raw_bookings(bronze_df: DataFrame) -> DataFrame:
    """Convert the stored bronze table to the ``raw_bookings`` input schema, dropping corrupt records.

    ``record_id`` packs the bronze file's number in load order into the high 32 bits and the row index within
    that file into the low 32 bits. IDs are stable because bronze is append-only.
    """
    files_df = with_row_numbers(
        bronze_df.select("ingest_ts", "_metadata.file_name").distinct(),
        ["ingest_ts", "file_name"],
    )
    records_df = bronze_df.select(
        "*", "_metadata.file_name", "_metadata.row_index"
    ).filter("corrupt_record IS NULL")
    return records_df.join(stage(files_df.drop("ingest_ts")), "file_name").selectExpr(
        "shiftleft(bigint(place), 32) + row_index AS record_id",
        *BOOKING_FIELDS,
        "source_file",
        "ingest_ts",
    )


def run_ingest_landing_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write pending JSON files to the landing directory and stream each into the bronze table exactly once."""
    warehouse = Warehouse(spark, output_dir)
    return ingest_landing(
        prepare_landing_dir(data_dir, warehouse), warehouse, files_per_batch
    )
