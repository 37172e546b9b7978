"""Tests that landed files propagate to serving tables, dashboards, defect categories and the model on every run."""

from freightlens.plans.layers.publish import (
    publish_landed_bookings,
    run_publish_landed_bookings,
)
from freightlens.plans.risk.training import CHAMPION_ALIAS, MODEL_NAME
from freightlens.sources.models import ModelRegistry
from tests.support import (
    add_input_file,
    booking_line,
    collect_dicts,
    write_landing_file,
    utc,
)


def section(report_df, section_name, *columns):
    rows = collect_dicts(
        report_df.filter(report_df.section == section_name).orderBy("place")
    )
    assert [row["place"] for row in rows] == list(range(1, len(rows) + 1))
    return [tuple(row[column] for column in columns) for row in rows]


def test_second_file_propagates_to_all_outputs_despite_interruption(
    spark, warehouse, tmp_path, stop_before
):
    landing_dir = str(tmp_path / "in")
    write_landing_file(
        landing_dir,
        "a.jsonl",
        booking_line(mode="ROAD"),
        booking_line(mode="AIR"),
        booking_line(mode=None),
    )
    first_report_df = publish_landed_bookings(spark, landing_dir, warehouse.root)
    assert section(first_report_df, "latest", "booking_id", "mode") == [("BK-1", "AIR")]
    assert section(first_report_df, "model", "n") == [(None,)]

    write_landing_file(
        landing_dir,
        "b.jsonl",
        booking_line(
            booking_id="BK-2", first_time_right=False, defect_reason="no invoice"
        ),
    )
    with stop_before("booking_store", version=3):
        publish_landed_bookings(spark, landing_dir, warehouse.root)
    second_report_df = publish_landed_bookings(spark, landing_dir, warehouse.root)
    assert section(second_report_df, "total", "n") == [(2,)]
    assert ("ftr_rate", 0.75) in section(second_report_df, "kpi", "metric", "value")
    assert section(second_report_df, "dashboard", "metric", "value") == [
        ("amendment_rate", 0),
        ("automation_share", 1),
        ("avg_lead_time", 2),
        ("bookings", 4),
        ("ftr_rate", 0.75),
        ("no_show_rate", 0),
        ("total_weight_kg", 40),
    ]
    assert section(second_report_df, "defects", "metric", "n") == [("CUSTOMS", 1)]
    assert section(second_report_df, "model", "n") == [(4,)]
    registry = ModelRegistry(warehouse, MODEL_NAME)
    assert registry.resolve(CHAMPION_ALIAS) == registry.latest() > 1
    assert (
        spark.read.text(warehouse.export("serving_readback").folder()).count()
        == second_report_df.count()
    )


def test_first_run_processes_half_of_files_rounded_up(spark, tmp_path):
    arrivals = [("c", 1), ("c", 9), ("b", 2), ("a", 2), ("b", 3), ("b", 3)]
    lines = [
        {
            "line_id": i,
            "file_name": name,
            "landed_at": utc(2025, 3, day),
            "line_text": booking_line(booking_id=str(i)),
        }
        for i, (name, day) in enumerate(arrivals)
    ]
    add_input_file(tmp_path, "landing_lines", lines)
    add_input_file(tmp_path, "booking_store", [{"booking_id": "seeded"}])
    add_input_file(tmp_path, "kpi_store", [])
    totals_df = run_publish_landed_bookings(spark, str(tmp_path)).filter(
        "section = 'total'"
    )
    assert sorted(totals_df.select("run_no", "n").collect()) == [(1, 4), (2, 7)]
