"""Compression-based quality scoring: classify a text by which class's dictionary compresses it better.

One Zstandard dictionary is trained on high-quality texts and one on low-quality texts. Each text is compressed
with both in short chunks, because in a long text back-references would soon outweigh the dictionary. The
per-byte difference in compressed size is converted to a probability by a logistic regression fitted on
out-of-fold features.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.arrays import slice_texts
from freightlens.llm.frames import whole_text
from freightlens.llm.labelled import LabelledSample, fit_on_sample, logistic

_PIECE_BYTES, _LEVEL = 512, 3
# Smoothing term added to each text's length, since compression savings are noisy for very short texts.
_PRIOR_BYTES = 256
_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for (bad, good) text and the logistic calibration coefficients."""

    dictionaries: tuple[bytes, bytes]
    curve: np.ndarray

    def score(self, text: str | Column) -> Column:
        """Return the probability that the full text is good. Null and empty texts score like very short ones."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return quality(whole_text(text))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return logistic(_extract_features(self.dictionaries, texts) @ self.curve)


def train(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4000,
    bytes_per_label: int = 2**24,
    dictionary_bytes: int = 2**15,
) -> QualityModel:
    """Train on a bounded sample of the documents that ``labels`` marks as good (``label`` 1) or bad (0).

    Training is deterministic. Texts are deduplicated, and null labels and extra columns are ignored.
    If either class is missing, the model returns the smoothed prior of the good class for every text.
    """
    fit_fn = partial(fit, dictionary_bytes=dictionary_bytes)
    return QualityModel(
        **fit_on_sample(documents, labels, rows_per_label, bytes_per_label, fit_fn)
    )


def fit(sample: LabelledSample, dictionary_bytes: int) -> QualityModel:
    if not sample.has_both_labels():
        return QualityModel((b"", b""), np.array([0, 0, sample.prior_log_odds()]))

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        bad_texts, good_texts = (
            sample.texts.filter(train_mask & (sample.labels == label))
            for label in (0, 1)
        )
        return _train_dictionary(bad_texts, dictionary_bytes), _train_dictionary(
            good_texts, dictionary_bytes
        )

    folds = np.argsort(np.argsort(sample.labels, kind="stable")) % _FOLDS
    features = np.empty((len(folds), 3))
    for k in range(_FOLDS):
        features[folds == k] = _extract_features(
            train_dictionaries(folds != k), sample.texts.filter(folds == k)
        )
    # Reweight to correct for the minority class being overrepresented in the sample.
    weights = (np.array(sample.population) / np.bincount(sample.labels))[sample.labels]
    return QualityModel(
        train_dictionaries(folds >= 0),
        _calibrate(features, sample.labels, weights / weights.mean()),
    )


def _pieces(text: bytes) -> Iterable[bytes]:
    num_chunks = max(1, round(len(text) / _PIECE_BYTES))
    return (
        text[start:end]
        for start, end in pairwise(
            len(text) * i // num_chunks for i in range(num_chunks + 1)
        )
    )


def _train_dictionary(texts: pa.Array, max_bytes: int) -> bytes:
    """Train a dictionary on deduplicated lines, to avoid overfitting to boilerplate shared by both classes."""
    unique_lines = dict.fromkeys(
        line
        for text in texts.cast(pa.binary()).to_pylist()
        for line in text.splitlines()
    )
    content = b"\n".join(unique_lines)
    if len(content) <= max(max_bytes, 16 * _PIECE_BYTES):
        return content[-max_bytes:]
    return zstandard.train_dictionary(
        max_bytes, list(_pieces(content)), k=128, d=8, level=_LEVEL
    ).as_bytes()


def _extract_features(dictionaries: tuple[bytes, bytes], texts: pa.Array) -> np.ndarray:
    """Return each text's per-byte savings (good vs. bad dictionary), smoothed inverse length and intercept term."""
    options = {"level": _LEVEL, "write_dict_id": False, "write_content_size": False}
    bad, good = (
        zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), **options)
        for d in dictionaries
    )

    def featurize(text: bytes) -> tuple[float, float, float]:
        bytes_saved = sum(
            len(bad.compress(chunk)) - len(good.compress(chunk))
            for chunk in _pieces(text)
        )
        return (
            bytes_saved / (len(text) + _PRIOR_BYTES),
            _PRIOR_BYTES / (len(text) + _PRIOR_BYTES),
            1,
        )

    batches = slice_texts(texts.cast(pa.binary()))
    return np.array(
        [featurize(text) for batch in batches for text in batch.to_pylist()], float
    ).reshape(-1, 3)


def _calibrate(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling with Newton's method. Label smoothing keeps the coefficients finite on separable data."""
    num_bad, num_good = np.bincount(labels)
    targets = np.where(labels, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    coefficients = np.zeros(features.shape[1])
    ridge = 1e-4 * np.eye(features.shape[1])
    for _ in range(50):
        probs = logistic(features @ coefficients)
        hessian = (features.T * weights * probs * (1 - probs)) @ features + ridge
        coefficients -= np.linalg.solve(
            hessian, features.T @ (weights * (probs - targets)) + ridge @ coefficients
        )
    return coefficients
