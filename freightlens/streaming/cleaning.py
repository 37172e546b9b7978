"""Streaming data quality checks with running counts, and deduplication of resent bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.bookings import content_hash
from freightlens.functions.times import month_label, parse_utc
from freightlens.operators.aggregate import summarise
from freightlens.operators.expectations import passes_drop_rules
from freightlens.operators.keyed import rows_to_insert
from freightlens.plans.layers.clean import (
    NON_NEGATIVE_WEIGHT,
    PROVENANCE_COLUMNS,
    EXPECTATIONS,
    VALID_TIMESTAMPS,
    filter_and_enrich,
    cast_raw_columns,
)
from freightlens.schemas import BOOKING_FIELDS
from freightlens.session import staged
from freightlens.sources.inputs import stream_input
from freightlens.sources.tables import JobStep, Table
from freightlens.sources.warehouse import Warehouse
from freightlens.streaming.runner import write_stream_to_table

STREAMED_TABLE = "bookings_streamed"


def clean_and_count(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Clean a raw stream, append it to silver and return cumulative data quality counts per source file."""
    clean_table = warehouse.table("silver", STREAMED_TABLE)
    count_exprs = {
        "rows_in": F.count("*"),
        "dropped": F.count("*") - F.count_if(passes_drop_rules(EXPECTATIONS)),
        "rows_written": F.count_if(passes_drop_rules(EXPECTATIONS)),
        "bad_timestamps": F.count_if(VALID_TIMESTAMPS.broken),
        "negative_weights": F.count_if(NON_NEGATIVE_WEIGHT.broken),
    }

    def apply_batch(batch: DataFrame, counts_table: Table, step: JobStep) -> None:
        clean_table.append(filter_and_enrich(batch).drop(*PROVENANCE_COLUMNS), step)
        counts_df = summarise(batch, ["source_file"], **count_exprs)
        if counts_table.exists():
            combined_df = counts_table.read().unionByName(counts_df)
            counts_df = summarise(
                combined_df,
                ["source_file"],
                **{name: F.sum(name) for name in count_exprs}
            )
        counts_table.replace(counts_df, step)

    return write_stream_to_table(
        cast_raw_columns(raw_df),
        warehouse,
        "silver",
        "rule_counts_by_file",
        apply_batch,
    )


def deduplicate_resends(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the first occurrence of each booking version to a table and return the table's contents.

    Duplicates can arrive arbitrarily late, so deduplication state can never expire. Streaming state would
    grow without bound on the executors and send all duplicates of a record to one task. Instead, each batch
    is checked against the target table, and duplicates within it are combined map-side before the shuffle.
    """
    valid_df = raw_df.filter(passes_drop_rules(EXPECTATIONS)).select(*BOOKING_FIELDS)
    versions_df = write_stream_to_table(
        valid_df, warehouse, "silver", "booking_versions", _append_new_versions
    )
    return versions_df.select(*BOOKING_FIELDS)


def filter_new_versions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return incoming records that are not yet stored, reading only the stored digests for the incoming months."""
    months = [row.month for row in incoming_df.select("month").distinct().collect()]
    return rows_to_insert(
        existing_df.filter(F.col("month").isin(months)), incoming_df, ["digest"]
    )


def _append_new_versions(batch: DataFrame, versions: Table, step: JobStep) -> None:
    """Append unseen booking versions. Duplicates share a booking month, so files are sorted by month for data skipping."""
    month = F.coalesce(month_label(parse_utc(F.col("booking_ts"))), F.lit("unreadable"))
    distinct_df = batch.distinct().withColumns(
        {"month": month, "digest": content_hash()}
    )
    if not versions.exists():
        versions.append(distinct_df.sortWithinPartitions("month"), step)
        return
    with staged(distinct_df) as incoming_df:
        versions.append(
            filter_new_versions(versions.read(), incoming_df).sortWithinPartitions(
                "month"
            ),
            step,
        )


def run_stream_expectation_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean the booking stream, keeping running counts of dropped rows and warnings per source file."""
    return clean_and_count(
        stream_input(spark, data_dir, "raw_bookings", files_per_batch),
        Warehouse(spark, output_dir),
    )


def run_stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Remove exact duplicates from the booking stream while keeping amendments."""
    return deduplicate_resends(
        stream_input(spark, data_dir, "raw_bookings", files_per_batch),
        Warehouse(spark, output_dir),
    )
