"""All defect texts and model replies here are synthetic test data."""

import json
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from freightlens.plans.defects.categories import (
    CATEGORIES,
    PROMPT_PREFIX,
    REMEDIATIONS,
    keyword_classifier,
)
from freightlens.plans.defects.classify import (
    classify_with_cache,
    filter_defective_bookings,
    read_classification,
    run_classify_defects_by_keyword,
    run_classify_defects_cached,
    run_sample_defect_texts,
)
from freightlens.plans.defects.hosted import (
    HostedModel,
    get_configured_model,
    run_classify_defects_hosted,
)
from freightlens.plans.defects.learned import (
    load_text_classifier,
    run_learn_defect_classifier,
)
from freightlens.plans.defects.replies import (
    FLAT_REPLIES_VIEW,
    read_flat_replies,
    run_flatten_defect_replies,
)
from freightlens.session import create_literal_df
from tests.odd_tables import DEFECT_TEXTS
from tests.support import (
    add_input_file,
    assert_matches_sql,
    make_clean_df,
    column,
    collect_dicts,
    read_rows,
    records,
    sql_rows,
)


class CountingClassifier:
    """A spy around the keyword classifier that records every input text."""

    def __init__(self):
        self.asked = []

    def __call__(self, texts_df):
        self.asked += [row.defect_reason for row in texts_df.collect()]
        return keyword_classifier(texts_df)


def make_stub_model(category, failing_text=None):
    """Return a stub model that assigns a fixed category and echoes the defect text as the remediation."""
    prefix_length = len(PROMPT_PREFIX)

    def complete(prompt):
        text = prompt[prefix_length:]
        return (
            "Sorry."
            if text == failing_text
            else json.dumps({"result": {"category": category, "remediation": text}})
        )

    return HostedModel("test-model", complete, tasks=2)


def test_classification_is_published_as_table_and_flat_view(spark, odd_dir, warehouse):
    assert read_classification(warehouse) is None
    run_classify_defects_by_keyword(spark, odd_dir, warehouse.root)
    for published_df in (
        read_classification(warehouse),
        spark.table("gold.defect_classification_flat"),
    ):
        assert_matches_sql(published_df, odd_dir, "classify_defects_by_keyword")


def test_parsed_replies_are_registered_as_view(spark, odd_dir):
    run_flatten_defect_replies(spark, odd_dir)
    assert_matches_sql(
        spark.table(FLAT_REPLIES_VIEW), odd_dir, "flatten_defect_replies"
    )


def test_each_text_without_valid_reply_is_classified_once(spark, odd_dir, warehouse):
    classifier = CountingClassifier()
    for _ in range(2):
        classified_df = run_classify_defects_cached(
            spark, odd_dir, warehouse.root, classifier
        )
        assert_matches_sql(classified_df, odd_dir, "classify_defects_cached")
    assert sorted(classifier.asked) == sorted(
        row["defect_reason"] for row in sql_rows(odd_dir, "defect_text_backlog")
    )


@pytest.mark.parametrize("unusable", [None, "Sorry."])
def test_invalid_classification_is_retried_until_valid(
    spark, warehouse, tmp_path, unusable
):
    def failing_classifier(texts_df):
        return keyword_classifier(texts_df).withColumn(
            "defect_category", F.lit(unusable).cast("string")
        )

    add_input_file(tmp_path, "raw_bookings", records({"defect_reason": "no invoice"}))
    add_input_file(tmp_path, "defect_replies", [])
    working_classifier = CountingClassifier()
    for classifier, category in [
        (failing_classifier, unusable),
        (working_classifier, "CUSTOMS"),
        (working_classifier, "CUSTOMS"),
    ]:
        classified_df = run_classify_defects_cached(
            spark, str(tmp_path), warehouse.root, classifier
        )
        assert column(classified_df, "defect_category") == [category]
    assert working_classifier.asked == ["no invoice"]


def test_interruption_loses_only_in_flight_batch(
    spark, empty_dir, warehouse, stop_before
):
    texts = {f"note {i}" for i in range(30)}
    defects_df = filter_defective_bookings(
        make_clean_df(spark, *({"defect_reason": text} for text in texts))
    )
    replies_df = read_flat_replies(spark, empty_dir)
    cache_table = warehouse.table("ml", "answers")
    with stop_before("answers", version=2):
        classify_with_cache(
            defects_df, replies_df, keyword_classifier, cache_table, instalment_size=10
        )
    cached_texts = {row.defect_reason for row in cache_table.read().collect()}
    classifier = CountingClassifier()
    classified_df = classify_with_cache(
        defects_df, replies_df, classifier, cache_table, instalment_size=10
    )
    assert set() < cached_texts < texts
    assert sorted(classifier.asked) == sorted(texts - cached_texts)
    assert column(classified_df, "defect_category") == ["OTHER"] * len(texts)


def test_hosted_model_retries_only_texts_with_invalid_replies(
    spark, warehouse, tmp_path
):
    texts = [*DEFECT_TEXTS, "hard", "hard"]
    add_input_file(
        tmp_path,
        "raw_bookings",
        records(*({"defect_reason": text} for text in texts), {}),
    )
    first_run_df = run_classify_defects_hosted(
        spark, str(tmp_path), warehouse.root, make_stub_model("CUSTOMS", "hard")
    )
    assert column(first_run_df, "remediation") == [*DEFECT_TEXTS, None, None]
    second_run_df = run_classify_defects_hosted(
        spark, str(tmp_path), warehouse.root, make_stub_model("HAZMAT")
    )
    assert (
        column(second_run_df, "defect_category")
        == ["CUSTOMS"] * len(DEFECT_TEXTS) + ["HAZMAT"] * 2
    )
    assert (
        warehouse.table("ml", "model_replies").read().count() == len(DEFECT_TEXTS) + 2
    )


def test_rows_are_marked_as_dry_run_without_endpoint(spark, odd_dir):
    classified_df = run_classify_defects_hosted(spark, odd_dir).where(
        "answered_by = 'dry-run'"
    )
    assert_matches_sql(
        classified_df.drop("answered_by"), odd_dir, "classify_defects_by_keyword"
    )


def test_dry_run_does_not_overwrite_model_classifications(spark, odd_dir, warehouse):
    run_classify_defects_hosted(
        spark, odd_dir, warehouse.root, make_stub_model("HAZMAT")
    )
    run_classify_defects_hosted(spark, odd_dir, warehouse.root)
    for published_df in (
        read_classification(warehouse),
        spark.table("gold.defect_classification_flat"),
    ):
        assert set(column(published_df, "answered_by")) == {"test-model"}


def test_sample_size_limits_model_requests(spark, odd_dir, warehouse):
    assert (
        run_classify_defects_hosted(
            spark, odd_dir, warehouse.root, sample_size=3
        ).count()
        == 3
    )
    assert warehouse.table("ml", "model_replies").read().count() <= 3


def test_model_is_configured_from_session_conf(spark):
    session = spark.newSession()
    for key, value in {
        "url": "https://models.invalid/chat",
        "name": "small",
        "tasks": "3",
    }.items():
        session.conf.set(f"spark.freightlens.model.{key}", value)
    model = get_configured_model(session)
    assert (model.complete.url, model.name, model.tasks) == (
        "https://models.invalid/chat",
        "small",
        3,
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_sample_is_representative_of_defective_bookings(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    bookings_pdf = pd.DataFrame(read_rows(input_dir, "raw_bookings")).dropna(
        subset=["booking_id", "defect_reason"]
    )
    eligible_pdf = bookings_pdf[bookings_pdf.defect_reason != ""].assign(
        quarter=bookings_pdf.ingest_ts.dt.quarter
    )
    sampled_ids = [
        row.record_id for row in run_sample_defect_texts(spark, input_dir).collect()
    ]
    sample_pdf = eligible_pdf[eligible_pdf.record_id.isin(sampled_ids)]
    assert len(sampled_ids) == len(sample_pdf) == min(500, len(eligible_pdf))
    for dimension in ("channel", "quarter"):
        distributions = [
            pdf[dimension].value_counts(normalize=True)
            for pdf in (sample_pdf, eligible_pdf)
        ]
        assert distributions[0].sub(distributions[1], fill_value=0).abs().max() < 0.1


def test_trained_classifier_outperforms_keyword_baseline_on_test_split(spark, data_dir):
    predictions_pdf = pd.DataFrame(
        collect_dicts(keyword_classifier(run_learn_defect_classifier(spark, data_dir)))
    )
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert 0.18 < len(test_pdf) / len(predictions_pdf) < 0.32
    assert (test_pdf.predicted_category == test_pdf.label).mean() > (
        test_pdf.defect_category == test_pdf.label
    ).mean()


def test_labels_use_majority_vote_and_saved_model_handles_any_text(
    spark, odd_dir, warehouse
):
    votes = defaultdict(Counter)
    for reply in {
        row["reply_id"]: row for row in sql_rows(odd_dir, "flatten_defect_replies")
    }.values():
        if reply["defect_category"] in CATEGORIES:
            votes[reply["defect_reason"]][reply["defect_category"]] += 1
    with pytest.raises(FileNotFoundError):
        load_text_classifier(warehouse)
    labels = (
        run_learn_defect_classifier(spark, odd_dir, warehouse.root)
        .select("defect_reason", "label")
        .collect()
    )
    assert sorted(labels) == sorted(
        (text, max(sorted(counts), key=counts.get)) for text, counts in votes.items()
    )

    texts_df = create_literal_df(
        spark,
        [(text,) for text in ["", "未知", *DEFECT_TEXTS]],
        {"defect_reason": "string"},
    )
    predictions = load_text_classifier(warehouse)(texts_df).collect()
    assert [row.remediation for row in predictions] == [
        REMEDIATIONS[row.defect_category] for row in predictions
    ]


def test_training_without_replies_returns_no_rows(spark, empty_dir):
    assert run_learn_defect_classifier(spark, empty_dir).collect() == []
