from freightlens.operators.ranking import with_lag_and_lead
from freightlens.plans.intake.versions import get_bookings_as_of, build_version_history
from freightlens.session import stage
from tests.support import column, make_raw_df, utc


def test_version_history_handles_redeliveries_amendments_and_reverts(
    spark, as_if_large
):
    deliveries = [
        (1, {}),
        (2, {"teu": -0.0}),
        (3, {"mode": None, "weight_kg": 5.0}),
        (3, {"weight_kg": 5.0}),
        (5, {}),
    ]
    raw_df = make_raw_df(
        spark,
        *(
            {"booking_id": "", "ingest_ts": utc(2025, 3, day)} | fields
            for day, fields in deliveries
        )
    )
    history_df = stage(build_version_history(raw_df))
    assert column(history_df, "version_no") == [1, 2, 3, 4]
    assert column(history_df, "deliveries") == [2, 1, 1, 1]
    assert column(history_df, "changed_fields") == [
        [],
        ["mode", "weight_kg"],
        ["mode"],
        ["weight_kg"],
    ]
    assert column(history_df, "valid_to") == [
        utc(2025, 3, 3),
        utc(2025, 3, 3),
        utc(2025, 3, 5),
        None,
    ]
    as_of_timestamps = [
        utc(2025, 2, 28),
        utc(2025, 3, 1),
        utc(2025, 3, 3),
        utc(2030, 1, 1),
    ]
    assert [
        column(get_bookings_as_of(history_df, ts), "version_no")
        for ts in as_of_timestamps
    ] == [[], [1], [3], [4]]


def test_lag_and_lead_cross_block_boundaries(spark):
    df = spark.range(20).selectExpr("id", "id % 2 AS booking", "id DIV 2 + 1 AS place")
    result_df = with_lag_and_lead(df, ["booking"], "place", "id", block=3)
    assert column(result_df, "previous", order_by="id") == [None, None, *range(18)]
    assert column(result_df, "following", order_by="id") == [*range(2, 20), None, None]
