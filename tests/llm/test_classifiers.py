"""Test the quality and toxicity classifiers. The low-quality text and insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from freightlens.llm import compression_quality, gru, toxicity
from freightlens.llm.labelled import fit_on_sample
from tests.llm.corpus import documents, labels, prose, collect_sorted_tuples

_INSULTS = ["grumblewort", "snarf", "blatherskite", "zounderkite"]


def junk(seed):
    return prose(seed).replace(" ", random.Random(seed).choice([" | ", "### ", "$$$ "]))


def abusive(seed):
    return " ".join(
        [
            prose(seed, 40),
            _INSULTS[seed % 4],
            prose(-seed, seed % 60),
            _INSULTS[seed % 3],
        ]
    )


def train_toxicity(corpus, marks):
    return toxicity.train(corpus, marks, steps=90)


CLASSIFIER_CASES = {
    "quality": (compression_quality.train, junk, prose),
    "toxicity": (train_toxicity, prose, abusive),
}


def trained(spark, kind, partitions=3):
    train, *text_generators = CLASSIFIER_CASES[kind]
    label_rows = [(doc_id, doc_id // 100) for doc_id in range(200)]
    corpus = documents(
        spark,
        [(doc_id, text_generators[label](doc_id)) for doc_id, label in label_rows],
        partitions,
    )
    return train(corpus, labels(spark, label_rows))


@pytest.fixture(scope="module")
def models(spark):
    return {kind: trained(spark, kind) for kind in CLASSIFIER_CASES}


def score_texts(spark, model, texts):
    scores_by_id = dict(
        collect_sorted_tuples(
            documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
        )
    )
    return np.array([scores_by_id[doc_id] for doc_id in range(len(texts))])


@pytest.mark.parametrize("kind", CLASSIFIER_CASES)
def test_classifies_unseen_texts(spark, models, kind):
    _, make_negative, make_positive = CLASSIFIER_CASES[kind]
    assert (
        score_texts(spark, models[kind], [*map(make_negative, range(500, 550))]).max()
        < 0.3
    )
    assert (
        score_texts(spark, models[kind], [*map(make_positive, range(500, 550))]).min()
        > 0.7
    )


@pytest.mark.parametrize("kind", CLASSIFIER_CASES)
def test_edge_case_texts_get_valid_and_consistent_scores(spark, models, kind):
    scores = score_texts(
        spark,
        models[kind],
        [None, "", prose(1), prose(1), "\0", "😀", "x" * 200_000, prose(2, 50_000)],
    )
    assert np.all((scores >= 0) & (scores <= 1))
    assert scores[[0, 2]] == pytest.approx(scores[[1, 3]], abs=1e-6)
    assert len(score_texts(spark, models[kind], [])) == 0


@pytest.mark.parametrize("kind", CLASSIFIER_CASES)
def test_model_does_not_depend_on_partitioning(spark, models, kind):
    texts = pa.array([prose(7), junk(7), abusive(7)])
    assert (
        trained(spark, kind, 1).probabilities(texts).tolist()
        == models[kind].probabilities(texts).tolist()
    )


@pytest.mark.parametrize("kind", CLASSIFIER_CASES)
@pytest.mark.parametrize(
    "marks, share", [([], 1 / 2), ([(1, 1), (2, 1), (3, None)], 3 / 4)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, kind, marks, share
):
    model = CLASSIFIER_CASES[kind][0](
        documents(spark, [(doc_id, prose(doc_id)) for doc_id, _ in marks]),
        labels(spark, marks),
    )
    assert score_texts(spark, model, [None, prose(9)]) == pytest.approx([share, share])


@pytest.mark.parametrize("kind", CLASSIFIER_CASES)
def test_training_accepts_null_texts(spark, kind):
    model = CLASSIFIER_CASES[kind][0](
        documents(spark, [(1, None), (2, "")]), labels(spark, [(1, 0), (2, 1)])
    )
    assert score_texts(spark, model, [""]) == pytest.approx([0.5], abs=0.05)


def test_detects_toxicity_at_any_position_in_long_text(spark, models):
    words = prose(3, 3_000).split()
    texts = [
        " ".join([*words[:index], "snarf zounderkite", *words[index:]])
        for index in (0, 47, 63, 1_500, 3_000)
    ]
    *toxic_scores, clean_score = score_texts(
        spark, models["toxicity"], [*texts, " ".join(words)]
    )
    assert clean_score < 0.3 < min(toxic_scores)


def test_junk_after_clean_prefix_lowers_quality_score(spark, models):
    assert (
        score_texts(
            spark,
            models["quality"],
            [prose(3, 500) + "".join(map(junk, range(600, 700)))],
        )
        < 0.3
    )


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    corpus = documents(
        spark,
        [(doc_id, f"{doc_id:010}") for doc_id in range(100)] + [(100, "long" * 50)] * 2,
    )
    label_rows = [(doc_id, 0) for doc_id in range(90)] + [
        (90, 1),
        (90, 1),
        (91, 0),
        (91, 1),
        (92, 7),
        (100, 1),
        (999, 1),
    ]
    sample = fit_on_sample(
        corpus, labels(spark, [*label_rows, (None, 1)]), 30, 200, fit=lambda x: x
    )
    assert (np.bincount(sample["labels"]).tolist(), sample["population"]) == (
        [20, 1],
        (90, 2),
    )


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=weight.shape)
        for name, weight in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    d_log_odds = rng.normal(size=4)
    gradients, d_inputs = gru.backward(
        weights, gru.forward(weights, inputs), d_log_odds
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        baseline = gru.forward(weights, inputs).log_odds
        values += perturbation
        finite_difference = d_log_odds @ (
            gru.forward(weights, inputs).log_odds - baseline
        )
        assert finite_difference == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-4
        )
