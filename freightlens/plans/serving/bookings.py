"""The serving table for the application's booking lookups, with one row per booking id.

In addition to the serving fields, each row has lineage columns: whether its id was in the seed data
(``seeded``), which job last wrote it (``written_by``), and which source record it came from.
"""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.columns import (
    all_matching_labels,
    any_of,
    first_matching_label,
    alias_columns,
)
from freightlens.operators.keyed import deduplicate_by_key, rows_to_insert, upsert
from freightlens.operators.ranking import get_top_n
from freightlens.plans.layers.clean import (
    get_earliest_records,
    get_latest_records,
    read_clean,
)
from freightlens.schemas import SERVING_FIELDS
from freightlens.session import checkpoint_to_shared_dir, stage
from freightlens.sources.inputs import read_input_or_empty, read_input
from freightlens.sources.tables import JobStep, Table
from freightlens.sources.warehouse import Warehouse

STORE_TABLE = "booking_store"
RECENT_BOOKINGS_LIMIT = 5_000

# The application displays these as numbers and expects 0 instead of null.
_ZERO_FILL_COLUMNS = (
    "weight_kg",
    "capacity_utilization",
    "lead_time_days",
    "amendment_count",
)


class BookingStore(Table):
    """A merge-on-read table in which a booking is corrected by appending an earlier record.

    Reads return the earliest record of each booking. Once the fraction of superseded rows exceeds
    ``max_superseded_fraction``, compaction rewrites the table without them.
    """

    def __init__(self, warehouse: Warehouse, max_superseded_fraction: float = 0.1):
        super().__init__(warehouse.spark, warehouse.path("serving", STORE_TABLE))
        self._max_overtaken_share = max_superseded_fraction

    def read(self) -> DataFrame:
        """Return one row per booking. Duplicates are detected by id hash, so only those rows need sorting."""
        all_rows = self.read_written()
        id_hash = F.xxhash64("booking_id")
        duplicate_hashes = stage(
            all_rows.groupBy(id_hash.alias("id_hash"))
            .count()
            .filter("count > 1")
            .select("id_hash")
        )
        if duplicate_hashes.isEmpty():
            return all_rows
        unique_rows, duplicate_rows = (
            all_rows.join(duplicate_hashes, id_hash == F.col("id_hash"), how)
            for how in ("anti", "semi")
        )
        return unique_rows.unionByName(get_earliest_records(duplicate_rows))

    def read_written(self) -> DataFrame:
        """Return all rows, including superseded ones. This is sufficient for id lookups and avoids a shuffle."""
        return super().read()

    def append(self, df: DataFrame, step: JobStep | None = None) -> Self:
        """Append rows, sorted by id within partitions so that lookups can skip files."""
        return super().append(df.sortWithinPartitions("booking_id"), step)

    def compact(self) -> Self:
        """Rewrite the table without superseded rows, range-partitioning the files by booking id."""
        return self.replace(self.read().orderBy("booking_id"))

    def compact_if_due(self) -> Self:
        row_count, booking_count = (
            self.read_written()
            .groupBy("booking_id")
            .count()
            .agg(F.sum("count"), F.count("*"))
            .first()
        )
        return (
            self.compact()
            if booking_count
            and row_count - booking_count > self._max_overtaken_share * row_count
            else self
        )


def to_serving_rows(bookings: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Project clean bookings to the serving schema, followed by any ``extra_columns``."""
    return bookings.select(*SERVING_FIELDS, *extra_columns).fillna(
        0, _ZERO_FILL_COLUMNS
    )


def to_store_rows(bookings: DataFrame, job_name: str) -> DataFrame:
    """Project clean bookings to the store schema, recording ``job_name`` as the writer."""
    return to_serving_rows(
        bookings,
        F.lit(False).alias("seeded"),
        F.lit(job_name).alias("written_by"),
        "ingest_ts",
        "record_id",
    )


def open_store(data_dir: str | None, warehouse: Warehouse) -> BookingStore:
    """Open the booking store. On first use, seed it from the ``booking_store`` input table or create it empty."""
    lineage_columns = {
        "seeded": F.lit(True),
        "written_by": F.lit("seed"),
        **_build_null_record_columns(),
    }
    seed_rows = read_input_or_empty(
        warehouse.spark, data_dir, "booking_store"
    ).withColumns(lineage_columns)
    return BookingStore(warehouse).create_if_absent(seed_rows)


def _build_null_record_columns() -> dict[str, Column]:
    return {
        "ingest_ts": F.lit(None).cast("timestamp"),
        "record_id": F.lit(None).cast("bigint"),
    }


def with_inserted_flag(stored: DataFrame) -> DataFrame:
    """Select the serving fields and an ``inserted`` flag for bookings added after the store was seeded."""
    return stored.selectExpr(*SERVING_FIELDS, "NOT seeded AS inserted")


def get_most_recent_bookings(
    bookings: DataFrame, count: int = RECENT_BOOKINGS_LIMIT
) -> DataFrame:
    """Return the most recently booked records, ranked in ``place``. Break ties by record id, then by serving fields."""
    tie_breakers = map(F.asc_nulls_last, ("record_id", *SERVING_FIELDS))
    return get_top_n(bookings, count, [F.desc_nulls_last("booking_ts"), *tie_breakers])


def insert_recent_bookings(
    bookings: DataFrame, store: BookingStore, count: int = RECENT_BOOKINGS_LIMIT
) -> None:
    """Insert the most recent bookings, skipping ids already in the store. Existing rows are not modified."""
    missing_columns = {
        name: value
        for name, value in _build_null_record_columns().items()
        if name not in bookings.columns
    }
    recent = get_most_recent_bookings(
        to_store_rows(bookings.withColumns(missing_columns), "load"), count
    )
    incoming = checkpoint_to_shared_dir(
        deduplicate_by_key(recent, ["booking_id"], ["place"]).drop("place")
    )
    store.append(rows_to_insert(store.read_written(), incoming, ["booking_id"]))


def upsert_latest_records(bookings: DataFrame, store: BookingStore) -> None:
    """Upsert the latest record of each booking, retaining bookings that exist only in the store."""
    incoming = to_store_rows(bookings, "merge")
    load_order = ["ingest_ts", "record_id"]
    store.replace(
        upsert(
            store.read(),
            incoming,
            ["booking_id"],
            newest_by=load_order,
            preserve=["seeded"],
        )
    )


def reconcile(bookings: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the store with the latest records, returning each mismatched id with its status and differing columns."""
    expected_id = F.col("wanted.booking_id")
    stored_id = F.col("stored.booking_id")
    mismatch_conditions = {
        name: ~F.equal_null(f"wanted.{name}", f"stored.{name}")
        for name in SERVING_FIELDS
    }
    output_columns = {
        "booking_id": F.coalesce(expected_id, stored_id),
        "status": first_matching_label(
            {"missing": stored_id.isNull(), "orphaned": expected_id.isNull()},
            otherwise="stale",
        ),
        "differing_columns": F.when(
            expected_id == stored_id, all_matching_labels(mismatch_conditions)
        ).otherwise(F.array()),
    }
    expected = to_serving_rows(get_latest_records(bookings))
    joined = expected.alias("wanted").join(
        stored.alias("stored"), expected_id == stored_id, "full"
    )
    return joined.filter(any_of(mismatch_conditions.values())).select(
        *alias_columns(output_columns)
    )


def run_latest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 5,000 most recent booking records in the serving schema."""
    return get_most_recent_bookings(
        to_serving_rows(read_clean(spark, data_dir), "record_id")
    ).select("place", *SERVING_FIELDS)


def run_load_booking_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the 5,000 most recent bookings into the serving table, skipping existing ids."""
    store = open_store(data_dir, Warehouse(spark, output_dir))
    insert_recent_bookings(read_clean(spark, data_dir), store)
    return with_inserted_flag(store.read())


def run_merge_booking_amendments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the whole history into the serving table, so that amendments replace stale entries."""
    store = open_store(data_dir, Warehouse(spark, output_dir))
    upsert_latest_records(read_clean(spark, data_dir), store)
    action = first_matching_label(
        {"inserted": ~F.col("seeded"), "kept": F.col("written_by") == "seed"},
        otherwise="updated",
    )
    return store.read().select(*SERVING_FIELDS, action.alias("action"))


def run_reconcile_booking_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serving rows that are missing, orphaned or stale, which insert-only loads never correct."""
    return reconcile(
        read_clean(spark, data_dir), read_input(spark, data_dir, "booking_store")
    )
