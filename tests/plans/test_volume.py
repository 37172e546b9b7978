"""Check the sketches, forecast and hub ranking against exact values computed in Python."""

import bisect
import datetime
from collections import Counter, defaultdict

import numpy as np
import pytest

from freightlens.functions.bookings import MODE_UNITS
from freightlens.plans.volume.forecast import (
    HORIZON_DAYS,
    forecast_daily_volume,
    run_forecast_daily_volume,
)
from freightlens.plans.volume.network import run_hub_importance
from freightlens.plans.volume.sketches import (
    QUANTILES,
    SHIPMENT_SIZES,
    approx_heavy_shipper_lanes,
    run_approx_customer_reach,
    run_approx_heavy_shipper_lanes,
    run_approx_shipment_quantiles,
)
from freightlens.session import create_literal_df
from tests.support import column, collect_dicts, read_rows, sql_rows

START_DATE = datetime.date(2024, 1, 1)


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def bookings(tables):
    return sql_rows(tables, "conform_bookings")


def test_approx_customer_reach_is_within_tolerance_at_every_grain(
    spark, tables, bookings
):
    groups = defaultdict(list)
    for row in bookings:
        lane, mode = row["lane"], row["mode"]
        for key in (
            ("lane+mode", lane, mode),
            ("lane", lane, None),
            ("mode", None, mode),
            ("total", None, None),
        ):
            groups[key].append(row["customer_id"])
    reach = run_approx_customer_reach(spark, tables).collect()
    assert Counter(row[:4] for row in reach) == Counter(
        (*key, len(ids)) for key, ids in groups.items()
    )
    for row in reach:
        assert row.approx_customers == pytest.approx(
            len(set(groups[row[:3]]) - {None}), rel=0.03
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, tables, bookings):
    groups = defaultdict(list)
    for row in bookings:
        for measure in SHIPMENT_SIZES:
            if row[measure] is not None:
                bisect.insort(
                    groups[row["booking_month"], row["mode"], measure], row[measure]
                )
    estimates = collect_dicts(run_approx_shipment_quantiles(spark, tables))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row["booking_month"], row["mode"], row["measure"]]
        assert row["n"] == len(values)
        for name, quantile in QUANTILES.items():
            rank_errors = np.abs(np.arange(1, len(values) + 1) - quantile * len(values))
            assert row[name] in np.array(values)[rank_errors <= 0.002 * len(values) + 1]


def assert_heavy_pairs_found(heavy_hitters, counts, share):
    total = counts.total()
    assert {pair for pair, count in counts.items() if count >= share * total} <= {
        row[:2] for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert counts[row[:2]] >= share * total / 2
        assert row[2:] == (pytest.approx(counts[row[:2]], abs=share * total / 2), total)


def test_heavy_hitters_include_all_frequent_pairs_and_no_rare_pairs(
    spark, tables, bookings
):
    pairs = [(row["customer_id"], row["lane"]) for row in bookings]
    heavy_hitters = run_approx_heavy_shipper_lanes(spark, tables).collect()
    assert_heavy_pairs_found(
        heavy_hitters, Counter(pair for pair in pairs if None not in pair), share=0.001
    )


def test_finds_heavy_hitters_at_threshold_among_many_unique_pairs(spark, as_if_large):
    range_df = spark.range(100_000, numPartitions=7)
    pairs_df = range_df.selectExpr(
        "string(IF(id % 100 < 3, id % 100, id)) AS customer_id", "'1:' AS lane"
    )
    heavy_hitters = approx_heavy_shipper_lanes(pairs_df, share=0.01).collect()
    assert_heavy_pairs_found(
        heavy_hitters, Counter(map(tuple, pairs_df.collect())), share=0.01
    )
    assert len(heavy_hitters) == 3


def test_hub_importance_converges_to_pagerank_fixed_point(spark, tables, bookings):
    ranked = {row.hub_code: row for row in run_hub_importance(spark, tables).collect()}
    assert {row[:2] for row in ranked.values()} == {
        tuple(hub.values()) for hub in read_rows(tables, "hubs")
    }
    hub_pairs = ((row["origin_hub"], row["destination_hub"]) for row in bookings)
    edges = [
        (src, dst)
        for src, dst in hub_pairs
        if src != dst and src in ranked and dst in ranked
    ]
    dangling_mass = sum(row.importance for row in ranked.values() if not row.outbound)
    for hub, row in ranked.items():
        origins = [ranked[src] for src, dst in edges if dst == hub]
        inbound_rank = sum(
            origin.importance / origin.outbound for origin in origins
        ) + dangling_mass / len(ranked)
        assert (row.outbound, row.inbound) == (
            sum(src == hub for src, _ in edges),
            len(origins),
        )
        assert row.importance == pytest.approx(
            0.15 / len(ranked) + 0.85 * inbound_rank, abs=1e-10
        )


def test_forecast_covers_last_four_weeks_and_beats_mean_baseline(
    spark, tables, bookings
):
    keys = ((row["booking_date"], row["mode"]) for row in bookings)
    counts = Counter((date, mode) for date, mode in keys if date and mode in MODE_UNITS)
    dates = sorted(date for date, _ in counts)
    horizon = {
        last_date - datetime.timedelta(offset)
        for last_date in dates[-1:]
        for offset in range(HORIZON_DAYS)
    }
    forecast = run_forecast_daily_volume(spark, tables).collect()
    expected = [
        (date, mode, counts[date, mode]) for date in horizon for mode in MODE_UNITS
    ]
    assert sorted(row[:3] for row in forecast) == sorted(expected)
    assert all(0 <= row.forecast_bookings < np.inf for row in forecast)

    if counts.total() >= 10_000:
        train_counts = Counter(
            mode for date, mode in counts.elements() if date not in horizon
        )
        train_days = (min(horizon) - dates[0]).days
        baseline_error = sum(
            abs(row.actual_bookings - train_counts[row.mode] / train_days)
            for row in forecast
        )
        assert (
            sum(abs(row.actual_bookings - row.forecast_bookings) for row in forecast)
            < 0.8 * baseline_error
        )


def road_forecast(spark, counts):
    rows = [
        (str(START_DATE + datetime.timedelta(day)), "ROAD", count)
        for day, count in enumerate(counts)
    ]
    daily_df = create_literal_df(
        spark, rows, {"booking_date": "date", "mode": "string", "bookings": "bigint"}
    )
    return column(
        forecast_daily_volume(daily_df).filter("mode = 'ROAD'"),
        "forecast_bookings",
        order_by="booking_date",
    )


def test_forecast_follows_weekly_seasonality_and_ignores_holdout_actuals(spark):
    week = [100, 110, 120, 110, 100, 30, 20]
    assert road_forecast(spark, week * 70 + [1] * HORIZON_DAYS) == pytest.approx(
        week * 4
    )
    assert road_forecast(spark, week * 70 + [9_000] * HORIZON_DAYS) == pytest.approx(
        week * 4
    )


def test_forecast_uses_full_history_and_is_robust_to_resend_spikes(spark):
    history = [100] * 700
    assert road_forecast(spark, [200, *history[1:], *[1] * HORIZON_DAYS])[0] > 100.5
    assert road_forecast(
        spark, [*history[1:], 1_000_000, *[1] * HORIZON_DAYS]
    ) == pytest.approx([100] * HORIZON_DAYS, rel=0.07)


def test_forecast_follows_yearly_seasonality(spark):
    year = [299] * HORIZON_DAYS + [99] * (364 - HORIZON_DAYS)
    assert road_forecast(spark, year * 3 + [1] * HORIZON_DAYS) == pytest.approx(
        [297] * HORIZON_DAYS
    )
