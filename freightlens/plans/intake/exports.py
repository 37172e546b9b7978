"""Export raw bookings as JSON shards in the landing folder format, and as a CSV preview.

Both exports are sorted by booking time, with unparseable timestamps last and ties broken by record id.
All values round-trip unchanged.
"""

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from freightlens.functions import measures as m
from freightlens.functions.columns import any_of
from freightlens.functions.times import parse_utc
from freightlens.operators.aggregate import summarise
from freightlens.operators.packing import repartition_packed
from freightlens.operators.ranking import running_totals, get_top_n
from freightlens.plans.layers.clean import cast_raw_columns
from freightlens.schemas import BOOKING_FIELDS, to_ddl
from freightlens.sources.inputs import read_input
from freightlens.sources.warehouse import Warehouse

NUM_SHARDS = 8
PREVIEW_ROWS = 200

_SORT_KEYS = ("sort_second", "record_id")
_NULLS_LAST_SENTINEL = 2**63 - 1
# Rows are first counted by periods of 2**16 seconds, which is about 18 hours.
_PERIOD_BITS = 16

# Standard CSV: quotes are escaped by doubling, empty strings are written as "" and nulls as empty fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_shards(raw: DataFrame, path: str, num_shards: int = NUM_SHARDS) -> None:
    """Write contiguous shards as ``shard=<n>`` partitions of sorted files. Shard sizes differ by at most one row.

    Exact boundaries are computed from the two sort keys alone. Full rows are then shuffled only once, packed by
    column, into at least one task per core, so the shard count does not limit parallelism.
    """
    keyed = _with_sort_second(raw)
    second, record_id = map(F.col, _SORT_KEYS)
    boundary_indicators = [
        (
            (second > start.sort_second)
            | ((second == start.sort_second) & (record_id >= start.record_id))
        ).cast("int")
        for start in _find_shard_boundaries(keyed.select(*_SORT_KEYS), num_shards)
    ]
    (
        repartition_packed(keyed.select(*BOOKING_FIELDS, *_SORT_KEYS), *_SORT_KEYS)
        .withColumn("shard", sum(boundary_indicators, F.lit(0)))
        .sortWithinPartitions("shard", *_SORT_KEYS)
        .select(*BOOKING_FIELDS, "shard")
        .write.partitionBy("shard")
        .json(path, ignoreNullFields=False)
    )


def _find_shard_boundaries(keys: DataFrame, num_shards: int) -> list[Row]:
    """Return the starting sort key of every shard except the first. Remainder rows go to the earliest shards.

    Only keys in periods that contain a shard boundary are shuffled and numbered.
    """
    keys = keys.withColumns(
        {"period": F.shiftright("sort_second", _PERIOD_BITS), "rows": F.lit(1)}
    )
    periods = running_totals(
        summarise(keys, ["period"], rows=F.count("*")), [], ["period"], ["rows"]
    )
    total = F.col("rows_in_all")
    period_offset = F.col("rows_so_far") - F.col("rows")
    shard_size = F.floor(total / num_shards)
    remainder = total % num_shards
    positions = F.array(
        *(
            shard * shard_size + F.least(F.lit(shard), remainder) - period_offset + 1
            for shard in range(1, num_shards)
        )
    )
    boundaries = (
        periods.withColumn("place", F.explode(positions))
        .filter("place BETWEEN 1 AND rows")
        .collect()
    )
    if not boundaries:
        return []
    candidate_keys = keys.filter(
        F.col("period").isin([boundary.period for boundary in boundaries])
    )
    is_start = any_of(
        (F.col("period") == boundary.period) & (F.col("rows_so_far") == boundary.place)
        for boundary in boundaries
    )
    return (
        running_totals(candidate_keys, ["period"], _SORT_KEYS, ["rows"])
        .filter(is_start)
        .select(*_SORT_KEYS)
        .collect()
    )


def _with_sort_second(raw: DataFrame) -> DataFrame:
    epoch_seconds = F.unix_seconds(parse_utc(F.col("booking_ts")))
    return raw.withColumn(
        "sort_second", F.coalesce(epoch_seconds, F.lit(_NULLS_LAST_SENTINEL))
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the booking fields and ``shard`` partition column from a JSON export."""
    return spark.read.schema(f"{to_ddl(BOOKING_FIELDS)}, shard int").json(
        path, mode="FAILFAST"
    )


def write_preview(raw: DataFrame, path: str, num_rows: int = PREVIEW_ROWS) -> None:
    """Write the earliest bookings as a single CSV file."""
    earliest = get_top_n(_with_sort_second(raw), num_rows, _SORT_KEYS)
    earliest.coalesce(1).sortWithinPartitions("place").select(
        *BOOKING_FIELDS
    ).write.csv(path, **_CSV_OPTIONS)


def read_preview(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV preview, adding each row's 1-based position in the file as ``place``."""
    # Spark reads "" as null unless nullValue is overridden, so set it to a sentinel that never occurs in the data.
    preview = spark.read.csv(
        path,
        to_ddl(BOOKING_FIELDS),
        multiLine=True,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
    return preview.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def run_export_landing_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all bookings as eight time-ordered JSON shards, and summarise each shard from the written files."""
    export = Warehouse(spark, output_dir).export("landing_shards")
    export.publish(
        lambda path: write_shards(read_input(spark, data_dir, "raw_bookings"), path)
    )
    return summarise(
        cast_raw_columns(read_shards(spark, export.folder())),
        ["shard"],
        records=m.BOOKINGS,
        first_booking_ts=F.min("booking_ts"),
        last_booking_ts=F.max("booking_ts"),
        total_weight_kg=m.WEIGHT,
    )


def run_export_csv_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the 200 earliest bookings as a single CSV file, and return the rows read back from it."""
    export = Warehouse(spark, output_dir).export("bookings_preview")
    export.publish(
        lambda path: write_preview(read_input(spark, data_dir, "raw_bookings"), path)
    )
    return read_preview(spark, export.folder())
