"""Upsert the booking stream into the serving table, keyed by booking ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.keyed import deduplicate_by_key
from freightlens.plans.layers.clean import conform_bookings
from freightlens.plans.serving.bookings import (
    STORE_TABLE,
    BookingStore,
    open_store,
    to_store_rows,
    with_inserted_flag,
)
from freightlens.session import staged
from freightlens.sources.inputs import stream_input
from freightlens.sources.tables import JobStep
from freightlens.sources.warehouse import Warehouse
from freightlens.streaming.runner import process_micro_batches

_JOB_NAME = "stream"


def upsert_earliest_records(
    batch: DataFrame, store: BookingStore, step: JobStep
) -> None:
    """Insert the batch's earliest record for each booking that is not yet in the store.

    If an out-of-order file contains an earlier record than one this stream inserted, the earlier record
    replaces it, so the result does not depend on how files were batched. In both cases, only rows from
    the current batch are written.
    """
    if store.includes(step):
        return
    with staged(batch) as incoming_df, staged(
        _find_candidate_matches(store.read_written(), incoming_df)
    ) as candidates_df:
        # A single shuffle deduplicates the batch and resolves its conflicts with the store.
        union_df = incoming_df.withColumn("is_new", F.lit(True)).unionByName(
            candidates_df, allowMissingColumns=True
        )
        deduped_df = deduplicate_by_key(
            union_df,
            ["booking_id"],
            [F.col("written_by") == _JOB_NAME, "ingest_ts", "record_id", "is_new"],
        )
        store.append(deduped_df.filter("is_new").drop("is_new"), step)
        streamed_df = candidates_df.filter(F.col("written_by") == _JOB_NAME)
        if not (
            streamed_df.isEmpty()
            or streamed_df.join(
                store.read_last_write(), "booking_id", "left_semi"
            ).isEmpty()
        ):
            store.compact_if_due()


def _find_candidate_matches(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return a superset of the existing rows that match the incoming booking IDs.

    Only key columns are read, from files that overlap the batch's ID range. If the candidates outnumber the batch,
    a semi join filters them to its IDs. A small batch is broadcast in that join to avoid shuffling the store.
    """
    min_id, max_id, batch_size = incoming_df.agg(
        F.min("booking_id"), F.max("booking_id"), F.count("*")
    ).first()
    candidates_df = existing_df.filter(F.col("booking_id").between(min_id, max_id))
    if candidates_df.count() > batch_size:
        candidates_df = candidates_df.join(
            incoming_df.select("booking_id"), "booking_id", "left_semi"
        )
    return candidates_df.select(
        "booking_id",
        "written_by",
        "ingest_ts",
        "record_id",
        F.lit(False).alias("is_new"),
    )


def run_stream_booking_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the earliest record of each booking into the serving table, ignoring later duplicates."""
    warehouse = Warehouse(spark, output_dir)
    store = open_store(data_dir, warehouse)
    stream_df = to_store_rows(
        conform_bookings(
            stream_input(spark, data_dir, "raw_bookings", files_per_batch)
        ),
        _JOB_NAME,
    )
    process_micro_batches(
        stream_df,
        warehouse,
        STORE_TABLE,
        lambda batch, step: upsert_earliest_records(batch, store, step),
    )
    return with_inserted_flag(store.read())
