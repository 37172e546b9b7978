import pytest
from pyspark.sql import functions as F

from freightlens.plans.defects.categories import keyword_classifier
from freightlens.plans.defects.classify import filter_defective_bookings
from freightlens.plans.intake.audit import audit_booking_consistency
from freightlens.plans.intake.profile import summarise_dataset
from freightlens.plans.layers.clean import conform_bookings, find_violating_records
from freightlens.plans.layers.marts import MARTS
from freightlens.session import create_literal_df, stage
from freightlens.sources.synthetic import HUBS, generate_bookings


@pytest.fixture(scope="module")
def bookings(spark):
    return stage(generate_bookings(spark, 400_000))


def test_generation_is_deterministic_per_seed_regardless_of_partitioning(
    spark, bookings
):
    expected = bookings.filter("record_id < 50").orderBy("record_id").collect()
    assert generate_bookings(spark, 50, partitions=3).collect() == expected
    assert generate_bookings(spark, 50, seed=2).collect() != expected


def test_quality_rates_match_overall_and_channel_targets(bookings):
    metrics = {
        (row.measure, row.item): row.value
        for row in summarise_dataset(bookings).collect()
    }
    overall = {
        "ftr_rate": 0.823,
        "amendment_rate": 0.217,
        "cancel_rate": 0.024,
        "no_show_rate": 0.013,
    }
    by_channel = {
        "API": 0.893,
        "EDI": 0.882,
        "PORTAL": 0.838,
        "EMAIL": 0.689,
        "FAX_OCR": 0.565,
    }
    assert {name: metrics[name, "all"] for name in overall} == pytest.approx(
        overall, abs=0.004
    )
    assert {
        name: metrics["channel_ftr_rate", name] for name in by_channel
    } == pytest.approx(by_channel, abs=0.01)


def test_bookings_cover_every_day_lane_week_channel_and_month(bookings):
    row_counts = [mart.build(conform_bookings(bookings)).count() for mart in MARTS]
    assert row_counts == pytest.approx(
        [540 * 3, 15 * 15 * 3, 78 * 5, 5, 5, 18], rel=0.003
    )


def test_synthetic_bookings_pass_all_data_quality_rules(spark, bookings):
    hub_rows = [(code, country) for code, (_, country) in HUBS.items()]
    hubs_df = create_literal_df(
        spark, hub_rows, {"hub_code": "string", "country": "string"}
    )
    assert find_violating_records(bookings).isEmpty()
    assert (
        audit_booking_consistency(conform_bookings(bookings), hubs_df)
        .filter("violations > 0")
        .collect()
        == []
    )


def test_every_failed_booking_has_a_keyword_in_its_defect_reason(bookings):
    classified_df = keyword_classifier(
        filter_defective_bookings(conform_bookings(bookings))
    ).filter("defect_category <> 'OTHER'")
    assert classified_df.count() == bookings.filter(~F.col("first_time_right")).count()
