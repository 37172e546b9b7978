import datetime

import pytest

from freightlens.jobs import all_jobs, build_reference_sql
from freightlens.plans.serving.bookings import (
    STORE_TABLE,
    insert_recent_bookings,
    open_store,
)
from freightlens.plans.serving.kpis import run_upsert_kpi_snapshot
from freightlens.plans.serving.readback import run_serving_readback_report
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_clean_df,
    column,
    collect_dicts,
    query_duckdb,
    read_rows,
)

HEADLINE_METRICS_SQL = """
    SELECT avg(first_time_right::INT) AS ftr_rate, avg(is_electronic::INT) AS automation_share,
        avg(no_show::INT) AS no_show_rate, avg((amendment_count > 0)::INT) AS amendment_rate,
        avg(lead_time_days) AS avg_lead_time_days
"""


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_upserts_headline_kpis_and_preserves_other_metrics(
    spark, request, warehouse, stop_before, tables
):
    input_dir = request.getfixturevalue(tables)
    started_at = datetime.datetime.now(datetime.UTC)
    existing = {row["metric"]: row for row in read_rows(input_dir, "kpi_store")}
    with stop_before("kpi_store", version=2):
        run_upsert_kpi_snapshot(spark, input_dir, warehouse.root)
    assert_same_rows(
        collect_dicts(warehouse.table("serving", "kpi_store").read().drop("seeded")),
        list(existing.values()),
    )

    (expected_kpis,) = query_duckdb(
        input_dir,
        f"{HEADLINE_METRICS_SQL} FROM ({build_reference_sql('clean_bookings')})",
    ).to_pylist()
    unchanged_rows = [
        row | {"action": "kept"}
        for metric, row in existing.items()
        if metric not in expected_kpis
    ]
    for _ in range(2):
        snapshot = collect_dicts(
            run_upsert_kpi_snapshot(spark, input_dir, warehouse.root)
        )
        updated_at = max(row["updated_at"] for row in snapshot)
        upserted_rows = [
            {
                "metric": name,
                "value": value,
                "updated_at": updated_at,
                "action": "updated" if name in existing else "inserted",
            }
            for name, value in expected_kpis.items()
        ]
        assert_same_rows(snapshot, unchanged_rows + upserted_rows)
        assert updated_at > started_at


@pytest.mark.parametrize("name", ["load_booking_store", "merge_booking_amendments"])
def test_store_is_readable_after_interruption_and_rerun_is_idempotent(
    spark, odd_dir, warehouse, stop_before, name
):
    with stop_before(STORE_TABLE, version=2):
        all_jobs()[name](spark, odd_dir, warehouse.root)
    assert warehouse.table("serving", STORE_TABLE).read().count() == len(
        read_rows(odd_dir, "booking_store")
    )
    for _ in range(2):
        assert_matches_sql(
            all_jobs()[name](spark, odd_dir, warehouse.root), odd_dir, name
        )


def test_duplicates_count_toward_load_limit_and_latest_record_is_kept(
    spark, empty_dir, warehouse
):
    clean_df = make_clean_df(
        spark,
        {"booking_id": "twice", "booking_ts": "2025-03-06 10:00:00", "weight_kg": 1.0},
        {"booking_id": "twice", "booking_ts": "2025-03-07 10:00:00", "weight_kg": None},
        {"booking_id": "tied, but first"},
        {"booking_id": "tied"},
        {"booking_id": "undated", "booking_ts": "n/a"},
    )
    store = open_store(empty_dir, warehouse)
    insert_recent_bookings(clean_df, store, count=3)
    assert column(store.read(), "booking_id") == ["twice", "tied, but first"]
    assert column(store.read(), "weight_kg") == [0.0, 10.0]


def test_text_report_has_one_line_per_row_and_overwrites_previous_report(
    spark, odd_dir, empty_dir, warehouse
):
    for input_dir in (odd_dir, empty_dir):
        report_df = run_serving_readback_report(spark, input_dir, warehouse.root)
        lines = [
            row.value
            for row in spark.read.text(
                warehouse.export("serving_readback").folder()
            ).collect()
        ]
        assert len(lines) == report_df.count()
        assert ["total", "1", f"n={len(read_rows(input_dir, 'booking_store'))}"] in map(
            str.split, lines
        )
