"""Run jobs on a few bookings and compare with results calculated by hand from each job's requirements."""

import pytest

from freightlens.jobs import all_jobs
from tests.support import add_input_file, collect_dicts, records, utc


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a job on bookings given as overrides and collects the selected columns, sorted."""

    def run_job(job_name, columns, *bookings):
        add_input_file(tmp_path, "raw_bookings", records(*bookings))
        result_df = (
            all_jobs()[job_name](spark, str(tmp_path))
            .select(columns.split())
            .orderBy(columns.split())
        )
        return [tuple(row.values()) for row in collect_dicts(result_df)]

    return run_job


def booking_on(day, **overrides):
    return {"booking_ts": f"{day} 10:00:00", **overrides}


def by(customer_ids):
    return [{"customer_id": customer_id} for customer_id in customer_ids]


def test_customer_retention(result):
    activity = [
        ("01", "A"),
        ("01", "A"),
        ("01", "B"),
        ("03", "A"),
        ("03", "C"),
        ("03", None),
    ]
    bookings = (
        booking_on(f"2025-{month}-15", customer_id=customer_id)
        for month, customer_id in activity
    )
    january, march = utc(2025, 1, 1), utc(2025, 3, 1)
    assert result(
        "customer_retention",
        "first_month booking_month customers bookings retention",
        *bookings,
    ) == [
        (january, january, 2, 3, 1),
        (january, march, 1, 1, 0.5),
        (march, march, 1, 1, 1),
    ]


def test_customer_concentration(result):
    ranked = result(
        "customer_concentration",
        "place customer_id share cumulative_share",
        *by([*"CCBA", None]),
    )
    assert ranked == [(1, "C", 0.5, 0.5), (2, "A", 0.25, 0.75), (3, "B", 0.25, 1)]


def test_lane_customer_dependence(result):
    columns = "top_customer_id top_share concentration_index customers_for_half"
    assert result("lane_customer_dependence", columns, *by("BBBAAACD")) == [
        ("A", 3 / 8, 20 / 64, 2)
    ]


def test_lane_imbalance(result):
    backhaul = {"origin_hub": "BBB", "destination_hub": "AAA"}
    bookings = [{}, {}, {}, backhaul, backhaul | {"mode": "AIR"}, {"origin_hub": "BBB"}]
    assert result(
        "lane_imbalance",
        "first_hub mode outward_bookings return_bookings imbalance",
        *bookings,
    ) == [
        ("AAA", "AIR", 0, 1, -1),
        ("AAA", "ROAD", 3, 1, 0.5),
    ]


def test_automation_uplift(result):
    # The electronic failure rate is 50% for road. Ocean has no electronic bookings, so it falls back to the overall 25%.
    electronic = [
        {"first_time_right": False},
        {},
        *[{"mode": "AIR", "customer_id": "other"}] * 2,
    ]
    manual = [
        {"channel": "EMAIL", "first_time_right": False},
        {"channel": None, "mode": "OCEAN"},
    ]
    columns = (
        "customer_id manual_share manual_failures expected_failures expected_ftr_rate"
    )
    assert result("automation_uplift", columns, *electronic, *manual) == [
        ("CUST-1", 0.5, 1, 0.75, 0.625)
    ]


def test_volume_seasonality(result):
    # Four bookings over eight days (Monday to Monday) give a daily mean of 0.5.
    bookings = [
        booking_on("2025-03-03"),
        booking_on("2025-03-05"),
        booking_on("2025-03-10"),
        booking_on("2025-03-10"),
    ]
    assert result(
        "volume_seasonality", "cycle slot calendar_days seasonal_index", *bookings
    ) == [
        ("month", 3, 8, 1),
        ("weekday", 1, 2, 3),
        ("weekday", 2, 1, 0),
        ("weekday", 3, 1, 2),
        *(("weekday", day, 1, 0) for day in range(4, 8)),
    ]


def test_monthly_growth_by_mode(result):
    bookings = [
        booking_on("2024-03-01"),
        *[booking_on("2025-02-01")] * 4,
        *[booking_on("2025-03-01")] * 3,
    ]
    growth = result(
        "monthly_growth_by_mode", "bookings month_growth year_growth", *bookings
    )
    assert growth == [(1, None, None), (3, -0.25, 2), (4, None, None)]


def test_typical_day_by_mode(result):
    bookings = [
        *[booking_on("2025-03-01", lead_time_days=1.0)] * 3,
        booking_on("2025-03-02", lead_time_days=9.0),
    ]
    assert result(
        "typical_day_by_mode", "days bookings mean_daily_lead_time_days", *bookings
    ) == [(2, 4, 5)]


def test_departure_capacity_load(result):
    amended = [
        {"booking_id": "BK", "booked_capacity": 2.0},
        {"booking_id": "BK", "booked_capacity": 9.0},
    ]
    others = [
        {"booked_capacity": 3.0, "available_capacity": 8.0},
        {"booked_capacity": 50.0, "cancelled": True},
    ]
    columns = "bookings booked allotment utilization overbooked"
    assert result("departure_capacity_load", columns, *amended, *others) == [
        (2, 12, 10, 1.2, True)
    ]


def test_lead_time_percentiles(result):
    bookings = ({"lead_time_days": days} for days in (0.5, 1.0, 2.0, 30.0, None))
    columns = "bookings p10_days p50_days p90_days same_day_share"
    assert result("lead_time_percentiles", columns, *bookings) == [
        (4, 0.5, 1, 30, 0.25)
    ]


def test_channel_quality_alerts(result):
    # Given the first day's 50% failure rate, 9 failures out of 9 is 4.5 above expected, with a standard deviation of 1.5.
    bookings = [
        booking_on("2025-03-01"),
        *(
            booking_on(f"2025-03-0{day}", first_time_right=False)
            for day in [1] + [2] * 9
        ),
    ]
    assert result("channel_quality_alerts", "failures z_score alert", *bookings) == [
        (1, None, False),
        (9, 3, True),
    ]
