"""Silver layer: typed bookings with derived columns, validated against three data quality rules."""

from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.bookings import (
    capacity_utilization,
    defect_count,
    is_electronic,
    lane,
)
from freightlens.functions.columns import alias_columns
from freightlens.functions.times import month_start, parse_utc, utc_date, week_start
from freightlens.operators import expectations
from freightlens.operators.expectations import Expectation
from freightlens.operators.keyed import deduplicate_by_key
from freightlens.plans.layers.dictionary import (
    CLEAN_TABLE_COMMENT,
    with_column_metadata,
    compute_tag_coverage,
)
from freightlens.session import create_literal_df
from freightlens.sources.inputs import read_input
from freightlens.sources.tables import Table
from freightlens.sources.warehouse import Warehouse

CLEAN_TABLE = "bookings_clean"

# Ingestion metadata, kept in bronze but dropped from the clean table.
PROVENANCE_COLUMNS = ("source_file", "ingest_ts", "corrupt_record")

# Rules run after casting, so an unparseable timestamp counts as unknown rather than as a failure.
VALID_BOOKING_ID = Expectation("valid_booking_id", "booking_id IS NOT NULL", "drop")
VALID_TIMESTAMPS = Expectation("valid_timestamps", "departure_ts >= booking_ts", "warn")
NON_NEGATIVE_WEIGHT = Expectation("non_negative_weight", "weight_kg >= 0", "warn")
EXPECTATIONS = (VALID_BOOKING_ID, VALID_TIMESTAMPS, NON_NEGATIVE_WEIGHT)


def cast_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Parse the timestamps and cast ``amendment_count`` to int. Invalid values become null."""
    return raw_df.withColumns(_build_cast_columns())


def filter_and_enrich(typed_df: DataFrame) -> DataFrame:
    """Apply the drop rules and add the derived lane, capacity, defect and calendar columns."""
    return typed_df.filter(expectations.passes_drop_rules(EXPECTATIONS)).withColumns(
        _build_derived_columns()
    )


def conform_bookings(raw_df: DataFrame) -> DataFrame:
    """Transform raw batch or streaming records into clean bookings. Extra columns pass through.

    Only records without a booking id are dropped, and strings are not normalised. This is a plain
    projection, so Spark can prune any columns that a downstream query does not use.
    """
    return filter_and_enrich(cast_raw_columns(raw_df))


@cache
def _build_cast_columns() -> dict[str, Column]:
    return {
        "booking_ts": parse_utc(F.col("booking_ts")),
        "departure_ts": parse_utc(F.col("departure_ts")),
        "amendment_count": F.col("amendment_count").try_cast("int"),
    }


@cache
def _build_derived_columns() -> dict[str, Column]:
    booking_date = utc_date(F.col("booking_ts"))
    return {
        "is_electronic": is_electronic(),
        "lane": lane(),
        "capacity_utilization": capacity_utilization(),
        "defect_count": defect_count(),
        "booking_date": booking_date,
        "booking_week": week_start(booking_date),
        "booking_month": month_start(booking_date),
    }


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and conform the booking history, keeping the record id and provenance columns."""
    return conform_bookings(read_input(spark, data_dir, "raw_bookings"))


def get_latest_records(bookings_df: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each booking."""
    return deduplicate_by_key(
        bookings_df, ["booking_id"], [F.desc("ingest_ts"), F.desc("record_id")]
    )


def get_earliest_records(bookings_df: DataFrame) -> DataFrame:
    """Return the earliest ingested record for each booking."""
    return deduplicate_by_key(bookings_df, ["booking_id"], ["ingest_ts", "record_id"])


def rebuild_silver(raw_df: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the clean table, collecting rule counts during the write and storing them in its notes."""
    observation = Observation()
    observed_df = cast_raw_columns(raw_df).observe(
        observation, *alias_columns(expectations.outcome_counts(EXPECTATIONS))
    )
    clean_df = with_column_metadata(
        filter_and_enrich(observed_df).drop(*PROVENANCE_COLUMNS)
    )
    return warehouse.table("silver", CLEAN_TABLE).replace(
        clean_df,
        notes=lambda: {"comment": CLEAN_TABLE_COMMENT, "rule_counts": observation.get},
    )


def recorded_rule_counts(warehouse: Warehouse) -> DataFrame:
    """Return the per-rule outcome counts recorded for the input of the current clean table."""
    counts = warehouse.table("silver", CLEAN_TABLE).current().notes["rule_counts"]
    counts_df = create_literal_df(
        warehouse.spark, [list(counts.values())], dict.fromkeys(counts, "bigint")
    )
    return expectations.counts_by_rule(counts_df, EXPECTATIONS)


def find_violating_records(raw_df: DataFrame) -> DataFrame:
    """Return the unmodified raw records that violate a rule, with ``failed_rules`` and ``action`` added."""
    violations_df = expectations.violations(
        cast_raw_columns(raw_df.withColumn("delivered", F.struct("*"))), EXPECTATIONS
    )
    return violations_df.select("delivered.*", "failed_rules", "action")


def run_conform_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean table from the booking history."""
    return rebuild_silver(
        read_input(spark, data_dir, "raw_bookings"), Warehouse(spark, output_dir)
    ).read()


def run_tag_clean_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean table with comments and tags, and report the non-null count of each tagged column."""
    warehouse = Warehouse(spark, output_dir)
    table = rebuild_silver(read_input(spark, data_dir, "raw_bookings"), warehouse)
    warehouse.expose_table("silver", CLEAN_TABLE)
    return compute_tag_coverage(spark.read.parquet(table.folder()))


def run_expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records with a pass, fail or unknown outcome for each quality rule."""
    return expectations.report(
        cast_raw_columns(read_input(spark, data_dir, "raw_bookings")), EXPECTATIONS
    )


def run_expectation_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw records that violate a rule, and list them with their source file for the sender."""
    violations_df = find_violating_records(read_input(spark, data_dir, "raw_bookings"))
    quarantine_table = (
        Warehouse(spark, output_dir)
        .table("silver", "bookings_quarantine")
        .replace(violations_df)
    )
    return quarantine_table.read().select(
        "record_id", "booking_id", "source_file", "failed_rules", "action"
    )
