"""Read and write the landing directory, where bookings arrive as newline-delimited JSON.

A delivery is either a single file or a ``delivery=<name>.parts`` directory of part files written in
parallel. In both cases, the delivery name is recorded as the ``source_file`` of its lines.
"""

import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.columns import evaluate_once
from freightlens.functions.json_objects import finite_or_null, parse_record
from freightlens.schemas import BOOKING_FIELDS
from freightlens.session import stage
from freightlens.sources.files import HadoopDirectory
from freightlens.sources.inputs import create_file_stream_reader, read_input
from freightlens.sources.warehouse import Warehouse

_DELIVERY_COLUMN = "delivery"
_PARTS_SUFFIX = ".parts"


def prepare_landing_dir(data_dir: str, warehouse: Warehouse) -> str:
    """Write the ``landing_lines`` input table to the warehouse's landing directory and return its path."""
    landing_dir = warehouse.path("bronze", "landing")
    write_landing_files(
        read_input(warehouse.spark, data_dir, "landing_lines"), landing_dir
    )
    return landing_dir


def write_landing_files(lines_df: DataFrame, landing_dir: str) -> None:
    """Write one delivery per ``file_name``, skipping those already in the landing directory.

    New deliveries are committed atomically as one subdirectory, so an interrupted job leaves no partial delivery.
    """
    landing = HadoopDirectory(lines_df.sparkSession, landing_dir)
    if landing.exists():
        files_df = (
            lines_df.sparkSession.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(landing_dir)
        )
        existing_names_df = stage(
            files_df.select(_source_file_name().alias("file_name")).distinct()
        )
        lines_df = lines_df.join(existing_names_df, "file_name", "left_anti")
    deliveries_df = (
        lines_df.select(
            F.concat(F.url_encode("file_name"), F.lit(_PARTS_SUFFIX)).alias(
                _DELIVERY_COLUMN
            ),
            "line_id",
            "line_text",
        )
        # Rebalance to coalesce small deliveries and split very large ones across tasks.
        .hint("rebalance", _DELIVERY_COLUMN)
        .sortWithinPartitions(_DELIVERY_COLUMN, "line_id")
        .drop("line_id")
    )
    with landing.adding(f"landed-{uuid.uuid4().hex}") as staging_dir:
        deliveries_df.write.partitionBy(_DELIVERY_COLUMN).text(staging_dir)


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing directory as rows of ``line_text`` and ``source_file``."""
    return _with_source_file(
        spark.read.option("recursiveFileLookup", True).text(landing_dir)
    )


def stream_lines(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as ``read_lines``, processing each file once."""
    return _with_source_file(
        create_file_stream_reader(spark, files_per_batch).text(
            landing_dir, recursiveFileLookup=True
        )
    )


def is_blank_line() -> Column:
    """Return whether ``line_text`` is empty or contains only spaces and tabs."""
    return F.col("line_text").rlike(r"^[ \t]*+\z")


def parse_bookings(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into booking columns and add ``is_object``, true if the line is a single JSON object."""
    record, fields = _booking_columns()
    return lines_df.withColumn("_record", record).withColumns(fields).drop("_record")


@cache
def _booking_columns() -> tuple[Column, dict[str, Column]]:
    record = F.col("_record")
    fields = {
        name: finite_or_null(record[name]) if dtype == "double" else record[name]
        for name, dtype in BOOKING_FIELDS.items()
    }
    return evaluate_once(parse_record(F.col("line_text"), BOOKING_FIELDS)), {
        "is_object": record.isNotNull(),
        **fields,
    }


def _with_source_file(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("value").alias("line_text"), _source_file_name().alias("source_file")
    )


def _source_file_name() -> Column:
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    prefix = f"{_DELIVERY_COLUMN}="
    encoded = F.substring(
        parent_dir, len(prefix) + 1, F.length(parent_dir) - len(prefix + _PARTS_SUFFIX)
    )
    # The name is URL-encoded three times: by write_landing_files, as a partition value, and as part of a URI.
    decoded = F.url_decode(F.url_decode(F.url_decode(encoded)))
    # A single file's name is encoded only as part of a URI, where "+" is a literal plus rather than a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return F.when(
        parent_dir.startswith(prefix) & parent_dir.endswith(_PARTS_SUFFIX), decoded
    ).otherwise(file_name)
