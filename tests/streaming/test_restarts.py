"""Streaming output must not depend on micro-batch size, arrival order or restarts."""

import os
import time

import pytest

from freightlens.jobs import all_jobs
from freightlens.plans.serving.bookings import BookingStore
from freightlens.streaming.cleaning import (
    STREAMED_TABLE,
    run_stream_drop_resends,
    run_stream_expectation_counts,
    filter_new_versions,
)
from freightlens.streaming.marts import run_stream_daily_volume
from freightlens.streaming.serving import run_stream_booking_store
from tests.support import (
    add_input_file,
    assert_matches_sql,
    booking_line,
    column,
    final_plan,
    records,
    utc,
)

TABLES = {
    "stream_expectation_counts": "rule_counts_by_file",
    "stream_drop_resends": "booking_versions",
    "stream_daily_volume": "volume_daily_live",
    "stream_channel_quality_windows": "channel_quality_periods",
    "stream_booking_store": "booking_store",
}


@pytest.mark.parametrize("name", TABLES)
def test_micro_batches_with_restart_match_single_batch_result(
    spark, odd_dir, warehouse, stop_before, name
):
    with stop_before(TABLES[name], version=2):
        all_jobs()[name](spark, odd_dir, warehouse.root, files_per_batch=1)
    assert_matches_sql(
        all_jobs()[name](spark, odd_dir, warehouse.root, files_per_batch=1),
        odd_dir,
        name,
    )
    assert_matches_sql(all_jobs()[name](spark, odd_dir, warehouse.root), odd_dir, name)


@pytest.mark.parametrize("name", [*TABLES, "stream_risk_scoring"])
def test_reads_backfill_file_with_year_old_mtime(spark, warehouse, tmp_path, name):
    def add_inputs(record_id):
        add_input_file(tmp_path, "raw_bookings", records({}, first_id=record_id))
        add_input_file(
            tmp_path,
            "landing_lines",
            [{"line_id": record_id, "line_text": booking_line()}],
        )

    add_input_file(tmp_path, "booking_store", [])
    add_inputs(1)
    all_jobs()[name](spark, str(tmp_path), warehouse.root)
    add_inputs(2)
    for backfill_file in tmp_path.glob("*.parquet/part-001.parquet"):
        os.utime(backfill_file, (time.time() - 365 * 86_400,) * 2)
    result_df = all_jobs()[name](spark, str(tmp_path), warehouse.root)
    if name in TABLES:
        assert_matches_sql(result_df, tmp_path, name)
    else:
        assert column(result_df, "line_id", order_by="line_id") == [1, 2]


def test_failure_before_rule_count_commit_does_not_duplicate_silver_rows(
    spark, odd_dir, warehouse, stop_before
):
    with stop_before("rule_counts_by_file"):
        run_stream_expectation_counts(spark, odd_dir, warehouse.root, files_per_batch=2)
    run_stream_expectation_counts(spark, odd_dir, warehouse.root)
    assert_matches_sql(
        warehouse.table("silver", STREAMED_TABLE).read(), odd_dir, "conform_bookings"
    )


def test_record_arriving_a_year_late_updates_daily_aggregate(
    spark, warehouse, tmp_path
):
    add_input_file(
        tmp_path, "raw_bookings", records({}, {"booking_ts": "2026-03-05 10:00:00"})
    )
    run_stream_daily_volume(spark, str(tmp_path), warehouse.root)
    add_input_file(tmp_path, "raw_bookings", records({"weight_kg": 0.25}, first_id=3))
    mart_df = run_stream_daily_volume(spark, str(tmp_path), warehouse.root)
    assert column(mart_df, "total_weight_kg", order_by="booking_date") == [10.3, 10.0]


def test_deduplicates_across_runs_and_keeps_amendments(spark, warehouse, tmp_path):
    dated = {"booking_id": "BK", "teu": 0.0, "mode": None}
    undated = {"booking_id": "BK", "booking_ts": None}
    add_input_file(tmp_path, "raw_bookings", records(dated, undated))
    run_stream_drop_resends(spark, str(tmp_path), warehouse.root)
    add_input_file(
        tmp_path,
        "raw_bookings",
        records(dated | {"teu": -0.0}, undated, dated | {"mode": ""}, first_id=3),
    )
    versions_df = run_stream_drop_resends(spark, str(tmp_path), warehouse.root)
    assert column(versions_df, "mode", order_by="mode") == [None, "", "ROAD"]


def test_store_is_append_only_when_files_arrive_in_order(spark, warehouse, tmp_path):
    add_input_file(
        tmp_path, "booking_store", [{"booking_id": "BK-2", "weight_kg": 99.0}]
    )
    add_input_file(tmp_path, "raw_bookings", records({"weight_kg": 1.0}, {}))
    run_stream_booking_store(spark, str(tmp_path), warehouse.root)
    later_record = {"ingest_ts": utc(2025, 4, 1), "weight_kg": None}
    add_input_file(
        tmp_path,
        "raw_bookings",
        records(later_record, later_record | {"booking_id": "BK-1"}, first_id=3),
    )
    store_df = run_stream_booking_store(spark, str(tmp_path), warehouse.root)
    assert column(store_df, "weight_kg", order_by="booking_id") == [1.0, 99.0, 0.0]
    assert warehouse.superseded() == []


def test_out_of_order_records_correct_store_and_rewrite_it_only_past_threshold(
    spark, warehouse, tmp_path
):
    def ingest_and_verify(num_bookings, day):
        overrides = (
            {"booking_id": f"BK-{i}", "ingest_ts": utc(2025, 3, day), "weight_kg": day}
            for i in range(num_bookings)
        )
        add_input_file(
            tmp_path, "raw_bookings", records(*overrides, first_id=100 * day)
        )
        store_df = run_stream_booking_store(spark, str(tmp_path), warehouse.root)
        assert_matches_sql(store_df, tmp_path, "stream_booking_store")

    add_input_file(tmp_path, "booking_store", [])
    for num_bookings, day in [(30, 9), (1, 8), (1, 7)]:
        ingest_and_verify(num_bookings, day)
        assert (
            BookingStore(warehouse).read_last_write().count(),
            warehouse.superseded(),
        ) == (num_bookings, [])
    ingest_and_verify(5, 6)
    assert BookingStore(warehouse).read_last_write().count() == 30


def test_corrections_are_stored_as_regular_rows_and_earliest_record_is_served(
    spark, warehouse, tmp_path
):
    add_input_file(
        tmp_path, "booking_store", [{"booking_id": f"seed-{i}"} for i in range(30)]
    )
    for day in (9, 5, 7):
        overrides = {
            "booking_id": "BK",
            "ingest_ts": utc(2025, 3, day),
            "weight_kg": day,
        }
        add_input_file(tmp_path, "raw_bookings", records(overrides, first_id=day))
        store_df = run_stream_booking_store(spark, str(tmp_path), warehouse.root)
    assert column(store_df.filter("inserted"), "weight_kg") == [5.0]
    backing_table = warehouse.table("serving", "booking_store")
    assert column(
        backing_table.read().filter("NOT seeded"), "weight_kg", order_by="weight_kg"
    ) == [5.0, 9.0]
    assert list(backing_table.current().notes) == ["schema"]


def test_store_without_corrections_is_read_without_shuffle_or_sort(
    spark, warehouse, tmp_path, as_if_large
):
    add_input_file(tmp_path, "booking_store", [{"booking_id": "BK-2"}])
    add_input_file(
        tmp_path, "raw_bookings", records({}, {}, {}, {"booking_id": "BK-1"})
    )
    store_df = run_stream_booking_store(spark, str(tmp_path), warehouse.root)
    plan = final_plan(store_df)
    assert "Exchange" not in plan and "Sort" not in plan
    assert column(store_df, "inserted", order_by="booking_id") == [True, False, True]


def test_deduplication_scans_only_month_and_digest_columns(spark, odd_dir, warehouse):
    run_stream_drop_resends(spark, odd_dir, warehouse.root)
    stored_df = warehouse.table("silver", "booking_versions").read()
    incoming_df = spark.createDataFrame(
        stored_df.select("month", "digest").limit(2).toArrow()
    )
    assert "ReadSchema: struct<month:string,digest:binary>" in final_plan(
        filter_new_versions(stored_df, incoming_df)
    )
