from freightlens.plans.layers.marts import COMPLETENESS_BREAKDOWN
from freightlens.plans.quality.channels import (
    channel_quality_alerts,
    get_most_common_defect,
)
from tests.support import make_clean_df, column


def test_most_common_defect_is_read_from_mart(spark):
    fax_booking = {"channel": "FAX_OCR", "wrong_weight": True}
    mart_df = COMPLETENESS_BREAKDOWN.build(
        make_clean_df(spark, fax_booking, fax_booking | {"missing_address": True}, {})
    )
    assert get_most_common_defect(mart_df, "FAX_OCR").collect() == [
        ("FAX_OCR", "rate_wrong_weight", 1.0, 1)
    ]


def test_alerts_on_daily_failure_spike_but_not_on_single_failure(spark):
    daily_counts = {
        "2025-03-01": (1, 40),
        "2025-03-02": (1, 1),
        "2025-03-03": (1, 20),
        "2025-03-04": (8, 20),
    }
    bookings = [
        {"booking_ts": f"{day} 10:00:00", "first_time_right": i >= failures}
        for day, (failures, total) in daily_counts.items()
        for i in range(total)
    ]
    alerts_df = channel_quality_alerts(make_clean_df(spark, *bookings))
    assert column(alerts_df, "alert", order_by="booking_date") == [
        False,
        False,
        False,
        True,
    ]
