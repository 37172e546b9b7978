"""Tests that validate the fitted models on held-out data and against a NumPy reference fit."""

from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from freightlens.plans.layers.clean import read_clean
from freightlens.plans.risk import encoding, training
from freightlens.plans.risk.explain import (
    compute_permutation_importance,
    build_permuted_variants,
    run_risk_feature_importance,
    run_risk_model_coefficients,
)
from freightlens.plans.risk.features import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    REQUEST_DEFAULTS,
    TrainTestSplit,
    risk_features,
    run_stratified_split,
)
from freightlens.plans.risk.models import fit_boosted, fit_logistic, with_risk
from freightlens.plans.risk.training import (
    CHAMPION_ALIAS,
    MODEL_NAME,
    run_risk_model_report,
    run_train_risk_boosted,
    run_train_risk_logistic,
    split_history,
    train_champion,
)
from freightlens.schemas import RISK_FEATURES
from freightlens.sources.files import HadoopDirectory
from freightlens.sources.models import ModelRegistry
from tests.support import (
    add_input_file,
    channel_baseline_auc,
    column,
    collect_dicts,
    pairwise_auc,
    read_rows,
    records,
    sql_rows,
)

TRAINING_JOBS = {"logistic": run_train_risk_logistic, "boosted": run_train_risk_boosted}


@pytest.fixture
def registry(warehouse):
    return ModelRegistry(warehouse, MODEL_NAME)


def join_raw_bookings(df, data_dir):
    return pd.DataFrame(collect_dicts(df)).merge(
        pd.DataFrame(read_rows(data_dir, "raw_bookings")), on="record_id"
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_stratified_split_holds_out_25_percent_and_balances_class_weights(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    split_pdf = join_raw_bookings(run_stratified_split(spark, input_dir), input_dir)
    is_test = split_pdf.split == "test"
    train_pdf = split_pdf[split_pdf.split == "train"]
    assert sorted(split_pdf.record_id) == sorted(
        row["record_id"] for row in sql_rows(input_dir, "risk_features")
    )
    assert all(
        abs(group.sum() - len(group) / 4) <= 0.5
        for _, group in is_test.groupby(split_pdf[LABEL])
    )
    assert all(
        0.19 < group.mean() < 0.31
        for _, group in is_test.groupby(split_pdf.channel)
        if len(group) >= 1_000
    )
    assert list(train_pdf.groupby(LABEL).class_weight.sum()) == pytest.approx(
        [len(train_pdf) / 2] * 2
    )
    assert split_pdf.class_weight[is_test].isna().all()


@pytest.mark.parametrize("model", TRAINING_JOBS)
def test_holdout_auc_is_near_or_above_channel_baseline(
    spark, data_dir, warehouse, registry, model
):
    scores_pdf = join_raw_bookings(
        TRAINING_JOBS[model](spark, data_dir, warehouse.root), data_dir
    )
    train_pdf = scores_pdf[scores_pdf.split == "train"]
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    auc = pairwise_auc(test_pdf.risk, test_pdf[LABEL])
    assert auc > channel_baseline_auc(train_pdf, test_pdf) - 0.01

    metadata = registry.notes(1)
    confusion = Counter(zip(test_pdf.flagged, test_pdf[LABEL], strict=True))
    expected = {
        "roc_auc": auc,
        "train_rows": len(train_pdf),
        "positive_rate": scores_pdf[LABEL].mean(),
        "fn": confusion[False, 1],
    }
    assert {name: metadata["metrics"][name] for name in expected} == pytest.approx(
        expected
    )
    assert (metadata["parameters"]["model"], metadata["input_schema"]) == (
        model,
        RISK_FEATURES,
    )
    assert all(
        text in registry.report(1)
        for text in (f"{auc:.4f}", "weighted avg", str(confusion[True, 1]))
    )
    assert registry.resolve(CHAMPION_ALIAS) == (1 if model == "logistic" else None)
    assert model == "logistic" or registry.load(1).stages[-1].getNumTrees == 200


@pytest.mark.parametrize("model", TRAINING_JOBS)
def test_model_trained_on_edge_cases_scores_identically_after_reload(
    spark, odd_dir, warehouse, registry, model
):
    original_scores = dict(
        TRAINING_JOBS[model](spark, odd_dir, warehouse.root)
        .select("record_id", "risk")
        .collect()
    )
    features_df = risk_features(read_clean(spark, odd_dir))
    loaded_model = registry.load(1)
    assert (
        dict(with_risk(loaded_model, features_df).select("record_id", "risk").collect())
        == original_scores
    )
    unseen_df = features_df.withColumns(
        dict.fromkeys(CATEGORICAL_FEATURES, F.lit("never seen"))
    )
    assert all(
        0 <= row.risk <= 1 for row in with_risk(loaded_model, unseen_df).collect()
    )


def test_holdout_does_not_leak_into_training_and_latest_version_is_champion(
    spark, odd_dir, registry
):
    split = split_history(spark, odd_dir)
    corrupted_df = split.test.withColumns(
        {"channel": F.lit("leak"), "weight_kg": F.lit(1e9)}
    )
    corrupted_split = TrainTestSplit(
        split.train.unionByName(corrupted_df), split.train_sizes, split.test_sizes
    )
    expected, actual = (
        train_champion(s, registry).stages[-1].coefficients.toArray()
        for s in (split, corrupted_split)
    )
    assert actual == pytest.approx(expected, abs=1e-6)
    assert registry.resolve(CHAMPION_ALIAS) == 2


@pytest.mark.parametrize(
    ("outcomes", "risks"), [([], []), ([True] * 4, [0.0] * 4), ([False, None], [1.0])]
)
def test_training_handles_empty_or_single_class_data(spark, tmp_path, outcomes, risks):
    add_input_file(
        tmp_path,
        "raw_bookings",
        records(*({"first_time_right": outcome} for outcome in outcomes)),
    )
    assert [
        row.risk for row in run_train_risk_logistic(spark, str(tmp_path)).collect()
    ] == risks


def test_rejects_vocabulary_when_model_exceeds_memory_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(encoding, "model_memory", lambda _: 10_000)
    with pytest.raises(ValueError, match="raise spark"):
        encoding.FeatureEncoding.fit(risk_features(read_clean(spark, odd_dir)))


@pytest.mark.parametrize(
    "learner", [partial(fit_logistic, max_iterations=3), partial(fit_boosted, trees=1)]
)
def test_model_supports_over_200_000_terms(spark, learner):
    default_columns = {name: F.lit(value) for name, value in REQUEST_DEFAULTS.items()}
    overrides = {
        "service_code": "string(id)",
        "channel": "string(id % 2)",
        LABEL: "int(id % 2)",
        "record_id": "id",
    }
    df = spark.range(200_001).withColumns(
        default_columns | {name: F.expr(sql) for name, sql in overrides.items()}
    )
    feature_encoding = encoding.FeatureEncoding.fit(df)
    assert len(feature_encoding.terms_of("service_code")) == 200_001
    assert column(
        with_risk(learner(df, feature_encoding).pipeline, df.limit(2)), "flagged"
    ) == [False, True]


def test_both_models_are_evaluated_on_same_rows(spark, odd_dir, warehouse):
    report_rows = run_risk_model_report(spark, odd_dir, warehouse.root).collect()
    labels = [row[LABEL] for row in sql_rows(odd_dir, "risk_features")]
    report_text = HadoopDirectory(
        spark, warehouse.export("risk_model_report").folder()
    ).read_text("report.txt")
    assert [row.model for row in report_rows] == ["logistic", "boosted"]
    for row in report_rows:
        assert (row.labelled_rows, row.positive_rate) == (
            len(labels),
            pytest.approx(np.mean(labels)),
        )
        assert (
            row.tn + row.fp + row.fn + row.tp
            == row.test_rows
            == pytest.approx(len(labels) / 4, abs=1)
        )
        assert row.fn + row.tp == pytest.approx(sum(labels) / 4, abs=0.5)
        assert f"{row.roc_auc:.4f}" in report_text


def test_report_uses_blockwise_boosting_alongside_logistic_model(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *_: pytest.fail("The trees were fitted row by row."),
    )
    monkeypatch.setattr(training, "fit_boosted", partial(fit_boosted, trees=3))
    logistic, boosted = run_risk_model_report(spark, odd_dir).collect()
    assert (boosted.model, boosted.test_rows) == ("boosted", logistic.test_rows)
    assert boosted.fn + boosted.tp == logistic.fn + logistic.tp


def test_report_fits_models_sequentially_before_scoring(spark, tmp_path, monkeypatch):
    events = []

    def spy(name, func):
        def wrapper(*args):
            events.append(f"start {name}")
            result = func(*args)
            events.append(f"end {name}")
            return result

        return wrapper

    monkeypatch.setattr(training, "fit_logistic", spy("fit", fit_logistic))
    monkeypatch.setattr(
        training, "fit_boosted", spy("fit", partial(fit_boosted, trees=1))
    )
    monkeypatch.setattr(training, "with_risk", spy("scoring", with_risk))
    add_input_file(
        tmp_path,
        "raw_bookings",
        records(*({"first_time_right": i < 8} for i in range(12))),
    )
    run_risk_model_report(spark, str(tmp_path))
    assert events[:5] == [
        "start fit",
        "end fit",
        "start fit",
        "end fit",
        "start scoring",
    ]


def term_values(rows, term):
    """Return the design matrix column for the given term."""
    if term.feature == "intercept":
        return np.ones(len(rows))
    if term.feature in CATEGORICAL_FEATURES:
        return np.array(
            [row[term.feature] == term.category for row in rows], dtype=float
        )
    values = np.array([row[term.feature] for row in rows], dtype=float)
    return (values - values.mean()) / (values.std() or 1)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_coefficients_reach_newton_method_optimum(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    terms = run_risk_model_coefficients(spark, input_dir).collect()
    rows = sql_rows(input_dir, "risk_features")
    design_matrix = np.column_stack([term_values(rows, term) for term in terms])
    labels = np.array([row[LABEL] for row in rows])
    weights = len(rows) / 2 / np.bincount(labels)[labels]
    l2_mask = np.array([term.feature != "intercept" for term in terms], dtype=float)

    def objective(coefficients):
        losses = np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ coefficients))
        return l2_mask @ coefficients**2 / 2 + weights @ losses

    optimum = np.zeros(len(terms))
    for _ in range(12):
        risks = 1 / (1 + np.exp(-design_matrix @ optimum))
        hessian = (
            design_matrix.T * weights * risks * (1 - risks)
        ) @ design_matrix + np.diag(l2_mask)
        optimum -= np.linalg.solve(
            hessian, design_matrix.T @ (weights * (risks - labels)) + l2_mask * optimum
        )

    fitted_coefficients = np.array([term.coefficient for term in terms])
    assert objective(fitted_coefficients) == pytest.approx(objective(optimum), rel=1e-4)
    assert (
        len(terms)
        == len({(name, row[name]) for row in rows for name in CATEGORICAL_FEATURES})
        + len(NUMERIC_FEATURES)
        + 1
    )
    assert sum(term.term_rows for term in terms) == len(rows) * (len(RISK_FEATURES) + 1)
    assert [term.odds_ratio for term in terms] == pytest.approx(
        np.exp(fitted_coefficients)
    )


def test_each_variant_permutes_only_one_feature(spark, odd_dir, as_if_large):
    rows = sql_rows(odd_dir, "risk_features")
    variants = collect_dicts(
        build_permuted_variants(risk_features(read_clean(spark, odd_dir)))
    )

    def count_values(input_rows, columns):
        return Counter(tuple(row[name] for name in columns) for row in input_rows)

    for feature in RISK_FEATURES:
        variant_rows = [row for row in variants if row["feature"] == feature]
        other_columns = [name for name in (*RISK_FEATURES, LABEL) if name != feature]
        assert count_values(variant_rows, [feature]) == count_values(rows, [feature])
        assert count_values(variant_rows, other_columns) == count_values(
            rows, other_columns
        )
        assert count_values(variant_rows, [feature, *other_columns]) != count_values(
            rows, [feature, *other_columns]
        )


def test_channel_has_highest_feature_importance(spark, data_dir):
    ranked = run_risk_feature_importance(spark, data_dir).orderBy("place").collect()
    assert sorted(row.feature for row in ranked) == sorted(RISK_FEATURES)
    assert [row.auc_drop for row in ranked] == sorted(
        (row.auc_drop for row in ranked), reverse=True
    )
    assert ranked[0].feature == "channel"
    assert 0.1 < ranked[0].auc_drop < ranked[0].baseline_auc - 0.45


def test_constant_feature_has_zero_importance(spark, odd_dir):
    split = split_history(spark, odd_dir)
    pipeline = fit_logistic(
        split.train, encoding.FeatureEncoding.fit(split.train)
    ).pipeline
    test_df = split.test.withColumn("mode", F.lit("AIR"))
    scores_pdf = pd.DataFrame(collect_dicts(with_risk(pipeline, test_df)))
    mode_row = (
        compute_permutation_importance(pipeline, test_df)
        .where("feature = 'mode'")
        .first()
    )
    assert (mode_row.auc_drop, mode_row.baseline_auc) == (
        0,
        pytest.approx(pairwise_auc(scores_pdf.risk, scores_pdf[LABEL])),
    )
