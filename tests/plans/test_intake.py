"""Tests for export compatibility with external readers and for duplicate grouping on long chains and large groups."""

import csv
import datetime
import json
from pathlib import Path

import pytest

from freightlens.plans.intake.duplicates import suspected_duplicate_groups
from freightlens.plans.intake.exports import (
    read_shards,
    run_export_csv_preview,
    run_export_landing_shards,
)
from freightlens.schemas import BOOKING_FIELDS
from freightlens.sources.inputs import read_input
from tests.odd_tables import DEFECT_TEXTS
from tests.support import (
    add_input_file,
    assert_same_rows,
    make_clean_df,
    column,
    collect_dicts,
    read_rows,
    records,
    measure_shuffle_bytes,
    sql_rows,
    utc,
)


def test_shards_preserve_all_values_in_timestamp_order(
    spark, odd_dir, warehouse, as_if_large
):
    timestamps = {
        row["record_id"]: row["booking_ts"] or utc(9999, 1, 1)
        for row in sql_rows(odd_dir, "typed_bookings")
    }
    sorted_rows = sorted(
        read_rows(odd_dir, "raw_bookings"),
        key=lambda row: (timestamps[row["record_id"]], row["record_id"]),
    )
    expected = [{name: row[name] for name in BOOKING_FIELDS} for row in sorted_rows]
    for _ in range(2):
        run_export_landing_shards(spark, odd_dir, warehouse.root)
    export_dir = warehouse.export("landing_shards").folder()
    lines = [
        line
        for file in sorted(Path(export_dir).glob("shard=*/part-*"))
        for line in file.read_bytes().splitlines()
    ]
    assert list(map(json.loads, lines)) == expected
    assert_same_rows(
        collect_dicts(read_shards(spark, export_dir).drop("shard")), expected
    )


def test_export_shuffles_less_than_half_the_bytes_of_full_repartition(spark, tmp_path):
    timestamps = (
        utc(2025, 1, 1) + datetime.timedelta(hours=i * 7 % 9_000) for i in range(20_000)
    )
    add_input_file(
        tmp_path,
        "raw_bookings",
        records(*({"booking_ts": f"{ts:%F %T}"} for ts in timestamps)),
    )
    baseline_writer = (
        read_input(spark, str(tmp_path), "raw_bookings")
        .repartition(8)
        .write.format("noop")
        .mode("append")
    )
    export_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: run_export_landing_shards(spark, str(tmp_path))
    )
    assert (
        0
        < export_shuffle_bytes
        < measure_shuffle_bytes(spark, baseline_writer.save) / 2
    )


@pytest.mark.parametrize("sizes", [[1, 1, 1], [3, 3, 3, 2, 2, 2, 2, 2]])
def test_remainder_rows_go_to_first_shards_even_when_timestamps_tie(
    spark, tmp_path, sizes
):
    add_input_file(tmp_path, "raw_bookings", records(*[{}] * sum(sizes)))
    assert (
        column(
            run_export_landing_shards(spark, str(tmp_path)), "records", order_by="shard"
        )
        == sizes
    )


def test_preview_is_single_standard_csv_file(spark, warehouse, tmp_path):
    texts = [
        *DEFECT_TEXTS,
        "",
        None,
        '""',
        "a,b",
        " padded ",
        "#first",
        "null",
        "\r",
        "\\N",
    ]
    add_input_file(
        tmp_path,
        "raw_bookings",
        records(*({"booking_id": text, "defect_reason": text} for text in texts)),
    )
    preview_df = run_export_csv_preview(spark, str(tmp_path), warehouse.root)
    assert all(
        column(preview_df, name, order_by="place") == texts
        for name in ("booking_id", "defect_reason")
    )
    (csv_path,) = Path(warehouse.export("bookings_preview").folder()).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["defect_reason"] for row in csv.DictReader(csv_file)] == [
            text or "" for text in texts
        ]


def booked(booking_id, offset_seconds, weight_kg, departure_days=None):
    booking_ts = datetime.datetime(2025, 1, 1) + datetime.timedelta(
        seconds=offset_seconds
    )
    departure_ts = (
        None
        if departure_days is None
        else str(datetime.datetime(2025, 6, 1) + datetime.timedelta(departure_days))
    )
    return {
        "booking_id": booking_id,
        "booking_ts": str(booking_ts),
        "weight_kg": weight_kg,
        "departure_ts": departure_ts,
    }


def test_duplicate_grouping_handles_transitive_chains_and_large_groups(
    spark, as_if_large
):
    # Consecutive bookings in the chain are exactly one hour apart and match alternately on weight and departure.
    chain = [
        booked(f"chain {i:02d}", 3_600 * i, 100.0 + i // 2, (i + 1) // 2)
        for i in range(40)
    ]
    large_group = [booked(f"flood {i:04d}", i % 7, 5.0) for i in range(3_000)]
    unmatched = [
        booked("a second too late", 3_607, 5.0),
        booked("no clue", 0, None),
        booked("no clue either", 0, None),
    ]
    actual = suspected_duplicate_groups(
        make_clean_df(spark, *reversed(chain), *large_group, *unmatched)
    ).collect()
    groups = [[row["booking_id"] for row in group] for group in (chain, large_group)]
    assert sorted(actual) == [
        (booking_id, "CUST-1", group[0], len(group))
        for group in groups
        for booking_id in group
    ]
