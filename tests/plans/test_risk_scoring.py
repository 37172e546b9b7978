"""Tests for scoring historical bookings, what-if requests and the landing stream with a saved champion model."""

import pandas as pd
import pytest

from freightlens.plans.layers.clean import conform_bookings
from freightlens.plans.risk.features import LABEL, REQUEST_DEFAULTS
from freightlens.plans.risk.metrics import build_classification_report
from freightlens.plans.risk.scoring import (
    run_score_bookings,
    run_score_what_if_requests,
    score_bookings,
    what_if,
)
from freightlens.plans.risk.training import MODEL_NAME, load_champion
from freightlens.session import create_literal_df
from freightlens.sources.inputs import read_input
from freightlens.sources.landing import parse_bookings
from freightlens.sources.models import ModelRegistry
from freightlens.sources.warehouse import Warehouse
from freightlens.streaming.scoring import run_stream_risk_scoring
from tests.support import (
    assert_same_rows,
    channel_baseline_auc,
    make_clean_df,
    column,
    collect_dicts,
    pairwise_auc,
    read_rows,
    sql_rows,
)


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("trained")))


@pytest.fixture(scope="module")
def champion(data_dir, trained):
    return load_champion(data_dir, trained)


def test_scores_every_booking_without_retraining(spark, data_dir, trained, champion):
    scores_pdf = pd.DataFrame(
        collect_dicts(run_score_bookings(spark, data_dir, trained.root))
    )
    bookings_pdf = pd.DataFrame(read_rows(data_dir, "raw_bookings")).dropna(
        subset="booking_id"
    )
    assert sorted(scores_pdf.record_id) == sorted(bookings_pdf.record_id)
    assert scores_pdf.risk.between(0, 1).all()
    assert (scores_pdf.flagged == (scores_pdf.risk >= 0.5)).all()
    assert ModelRegistry(trained, MODEL_NAME).latest() == 1

    labelled_pdf = scores_pdf.merge(
        bookings_pdf[["record_id", "first_time_right"]].dropna(), on="record_id"
    )
    labelled_pdf[LABEL] = 1 - labelled_pdf.first_time_right.astype(int)
    assert pairwise_auc(labelled_pdf.risk, labelled_pdf[LABEL]) > channel_baseline_auc(
        labelled_pdf, labelled_pdf
    )


def test_risk_ignores_outcome_columns_and_scores_unseen_categories_equally(
    spark, champion
):
    pairs = [
        (
            {},
            {
                "first_time_right": False,
                "missing_address": True,
                "amendment_count": 9,
                "defect_reason": "Wrong.",
            },
        ),
        ({"channel": "PIGEON"}, {"channel": "TELEX"}),
        (
            {"weight_kg": None, "available_capacity": -1.0},
            {"weight_kg": 0.0, "booked_capacity": 0.0},
        ),
    ]
    risks = column(
        score_bookings(
            champion,
            make_clean_df(spark, *(booking for pair in pairs for booking in pair)),
        ),
        "risk",
    )
    assert risks[0::2] == risks[1::2]
    assert len(set(risks)) == len(pairs)


def test_requests_are_scored_once_with_defaults_for_omitted_fields(
    spark, odd_dir, trained, champion
):
    scored_df = run_score_what_if_requests(spark, odd_dir, trained.root)
    requests = {
        row["request_id"]: row["records"] or []
        for row in read_rows(odd_dir, "score_requests")
    }
    expected = [
        {"request_id": request_id, "record_no": record_no}
        | REQUEST_DEFAULTS
        | {name: value for name, value in (record or {}).items() if value is not None}
        for request_id, request_records in requests.items()
        for record_no, record in enumerate(request_records, 1)
    ]
    assert_same_rows(
        collect_dicts(scored_df.where("risk BETWEEN 0 AND 1").drop("risk", "flagged")),
        expected,
    )


def test_manual_channel_requests_have_higher_risk(spark, data_dir, trained, champion):
    avg_risk = dict(
        run_score_what_if_requests(spark, data_dir, trained.root)
        .groupBy("channel")
        .avg("risk")
        .collect()
    )
    assert avg_risk["API"] < avg_risk["EMAIL"] < avg_risk["FAX_OCR"]


def test_what_if_uses_defaults_for_omitted_fields(spark, champion):
    api, email, fax = (
        what_if(spark, champion, channel=channel).first()
        for channel in ("API", "EMAIL", "FAX_OCR")
    )
    assert api.risk < email.risk < fax.risk
    assert what_if(spark, champion, weight_kg="12").first() == fax
    with pytest.raises(ValueError, match="colour"):
        what_if(spark, champion, colour="red")


def test_auc_on_new_bookings_is_near_or_above_channel_baseline(
    spark, data_dir, champion
):
    landed_df = conform_bookings(
        parse_bookings(read_input(spark, data_dir, "landing_lines"))
    )
    labels_df = landed_df.selectExpr(
        "line_id", f"int(NOT first_time_right) AS {LABEL}"
    ).dropna()
    scores_pdf = pd.DataFrame(
        collect_dicts(
            score_bookings(champion, landed_df, key="line_id").join(
                labels_df, "line_id"
            )
        )
    )
    history_pdf = pd.DataFrame(sql_rows(data_dir, "risk_features"))
    assert (
        pairwise_auc(scores_pdf.risk, scores_pdf[LABEL])
        > channel_baseline_auc(history_pdf, scores_pdf) - 0.02
    )


def test_restarted_stream_scores_and_queues_each_booking_exactly_once(
    spark, odd_dir, trained, champion, stop_before
):
    with stop_before("precheck_queue", version=2):
        run_stream_risk_scoring(spark, odd_dir, trained.root, files_per_batch=1)
    streamed_df = run_stream_risk_scoring(
        spark, odd_dir, trained.root, files_per_batch=1
    )
    landed_df = conform_bookings(
        parse_bookings(read_input(spark, odd_dir, "landing_lines"))
    )
    batch_rows = collect_dicts(score_bookings(champion, landed_df, key="line_id"))
    assert_same_rows(collect_dicts(streamed_df), batch_rows)
    assert_same_rows(
        collect_dicts(trained.table("ml", "precheck_queue").read()),
        [row for row in batch_rows if row["flagged"]],
    )
    assert {row["flagged"] for row in batch_rows} == {True, False}


def test_classification_report_matches_hand_computed_values(spark):
    confusion_df = create_literal_df(
        spark, [(6, 2, 1, 3)], dict.fromkeys(["tn", "fp", "fn", "tp"], "bigint")
    )
    report = {
        label: metrics
        for label, *metrics in build_classification_report(confusion_df, []).collect()
    }
    assert report["0"] == pytest.approx([6 / 7, 6 / 8, 0.8, 8])
    assert report["1"] == pytest.approx([3 / 5, 3 / 4, 2 / 3, 4])
    assert report["accuracy"] == [None, None, 0.75, 12]
    assert report["weighted avg"] == pytest.approx([27 / 35, 0.75, 34 / 45, 12])
