"""Tests for layer job outputs, including late files, reruns and interruptions. The truncated JSON line is synthetic."""

import datetime

import pytest

from freightlens.plans.layers.clean import (
    CLEAN_TABLE,
    read_clean,
    recorded_rule_counts,
    run_conform_bookings,
    run_expectation_violations,
)
from freightlens.plans.layers.dictionary import (
    get_column_tags,
    find_columns_by_tag,
    with_column_metadata,
)
from freightlens.plans.layers.incremental import (
    IncrementalLaneMart,
    run_incremental_lane_refresh,
)
from freightlens.plans.layers.marts import run_quality_by_channel
from freightlens.plans.layers.refresh import refresh_all_layers
from tests.support import (
    add_input_file,
    assert_matches_sql,
    assert_same_rows,
    booking_line,
    collect_dicts,
    write_landing_file,
    read_rows,
    records,
    sql_rows,
    utc,
)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_rule_counts_are_published_with_clean_table(spark, request, warehouse, tables):
    input_dir = request.getfixturevalue(tables)
    run_conform_bookings(spark, input_dir, warehouse.root)
    assert_matches_sql(recorded_rule_counts(warehouse), input_dir, "expectation_report")


def test_column_comments_and_tags_persist_in_parquet(spark, odd_dir, warehouse):
    run_conform_bookings(spark, odd_dir, warehouse.root)
    clean_df = spark.read.parquet(warehouse.table("silver", CLEAN_TABLE).folder())
    assert all(field.metadata["comment"] for field in clean_df.schema)
    assert find_columns_by_tag(clean_df, "topic", "lane") == [
        "origin_hub",
        "destination_hub",
    ]
    assert find_columns_by_tag(clean_df, "genai_input") == ["defect_reason"]
    assert get_column_tags(with_column_metadata(clean_df)) == get_column_tags(clean_df)


def test_quarantine_preserves_raw_records(spark, odd_dir, warehouse):
    invalid_ids = {
        row.record_id
        for row in run_expectation_violations(spark, odd_dir, warehouse.root).collect()
    }
    quarantine_df = (
        warehouse.table("silver", "bookings_quarantine")
        .read()
        .drop("failed_rules", "action")
    )
    assert_same_rows(
        collect_dicts(quarantine_df),
        [
            row
            for row in read_rows(odd_dir, "raw_bookings")
            if row["record_id"] in invalid_ids
        ],
    )


def test_mart_refresh_overwrites_previous_contents(
    spark, odd_dir, empty_dir, warehouse
):
    assert not run_quality_by_channel(spark, odd_dir, warehouse.root).isEmpty()
    assert run_quality_by_channel(spark, empty_dir, warehouse.root).isEmpty()


def test_late_file_reaches_every_mart_exactly_once_despite_interruptions(
    spark, warehouse, tmp_path, stop_before
):
    landing_dir = str(tmp_path / "in")
    write_landing_file(
        landing_dir,
        "a.jsonl",
        booking_line(),
        booking_line(booking_id=None),
        "",
        '{"booking_id": "BK-cut',
    )
    assert {
        row.bookings
        for row in refresh_all_layers(spark, landing_dir, warehouse.root).collect()
    } == {1}

    write_landing_file(
        landing_dir,
        "late.jsonl",
        booking_line(booking_ts="2024-01-01 08:00:00", channel="EMAIL", mode="AIR"),
    )
    for table in (CLEAN_TABLE, "booking_velocity"):
        with stop_before(table, version=2):
            refresh_all_layers(spark, landing_dir, warehouse.root)
    counts = refresh_all_layers(spark, landing_dir, warehouse.root).collect()
    assert [row[1:] for row in counts] == [("bronze", 4, 2), ("silver", 2, 2)] + [
        ("gold", 2, 2)
    ] * 6
    assert [spark.table(f"{row.layer}.{row.table_name}").count() for row in counts] == [
        row.row_count for row in counts
    ]


@pytest.mark.parametrize(
    ("table", "version"), [("lane_totals", 1), ("lane_history", 2)]
)
def test_resumed_lane_refresh_matches_full_refresh(
    spark, odd_dir, warehouse, stop_before, table, version
):
    with stop_before(table, version):
        run_incremental_lane_refresh(spark, odd_dir, warehouse.root)
    for _ in range(2):
        history_df = run_incremental_lane_refresh(spark, odd_dir, warehouse.root)
        assert_matches_sql(history_df, odd_dir, "incremental_lane_refresh")
    expected = [
        {name: row[name] for name in row.keys() - {"lane"}}
        for row in sql_rows(odd_dir, "lane_concentration")
    ]
    assert_same_rows(collect_dicts(IncrementalLaneMart(warehouse).current()), expected)


def test_apply_load_is_incremental_and_idempotent(spark, odd_dir, warehouse):
    mart = IncrementalLaneMart(warehouse)
    clean_df = read_clean(spark, odd_dir)
    load_filters = {
        datetime.date(2024, 10, 1): "ingest_ts < '2025-01-01 00:00:00Z'",
        datetime.date(
            2025, 1, 1
        ): "ingest_ts BETWEEN '2025-01-01 00:00:00Z' AND '2025-03-31 23:59:59Z'",
        datetime.date(2025, 7, 1): "ingest_ts >= '2025-07-01 00:00:00Z'",
    }
    for load_date, condition in load_filters.items():
        for _ in range(2):
            mart.apply_load(clean_df.filter(condition), load_date)
    assert_matches_sql(mart.history.read(), odd_dir, "incremental_lane_refresh")


def test_quarter_loaded_in_batches_matches_single_run_history(
    spark, warehouse, tmp_path, stop_before
):
    def add_batch(first_id, *bookings):
        overrides = (
            {"ingest_ts": utc(*day), "customer_id": customer_id}
            for day, customer_id in bookings
        )
        add_input_file(tmp_path, "raw_bookings", records(*overrides, first_id=first_id))

    def refresh_and_verify():
        history_df = run_incremental_lane_refresh(spark, str(tmp_path), warehouse.root)
        assert_matches_sql(history_df, tmp_path, "incremental_lane_refresh")
        return tuple(
            IncrementalLaneMart(warehouse)
            .current()
            .select("bookings", "distinct_customers")
            .first()
        )

    add_batch(1, ((2025, 3, 1), "A"), ((2025, 3, 2), "A"))
    assert refresh_and_verify() == (2, 1)
    add_batch(3, ((2025, 3, 30), "B"), ((2025, 4, 1), "C"))
    with stop_before("lane_history", version=3):
        refresh_and_verify()
    assert refresh_and_verify() == (4, 3)
    add_batch(5, ((2024, 12, 1), "C"))
    assert refresh_and_verify() == (5, 3)
