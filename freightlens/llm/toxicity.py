"""Toxicity scoring with a bidirectional GRU over overlapping windows of a text.

Each word's features are the mean embedding of its character trigrams, a word embedding if it is frequent,
and its *evidence*: how much more likely the word and its stem are in toxic texts. A text's score is the maximum
over its windows, so one abusive passage is not diluted in a long text. Labels are per text, so training also
uses the highest-scoring window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm import gru
from freightlens.llm.arrays import (
    uint64_windows,
    mix64,
    lengths_to_offsets,
    parent_indices,
    local_indices,
    concat_ranges,
    run_start_mask,
    slice_texts,
)
from freightlens.llm.frames import whole_text
from freightlens.llm.labelled import LabelledSample, fit_on_sample, logistic
from freightlens.llm.words import Words, plain_words

WINDOW_WORDS, STRIDE_WORDS = 64, 48

_WORD_SLOTS = 2**21
_FREQUENT_WORDS = 2**11
_TRIGRAM_SLOTS = 2**14
_EMBEDDING, _UNITS, _STEM_BYTES = 6, 12, 6
_NUM_FEATURES = 2 * _EMBEDDING + 2
_WINDOWS_AT_ONCE = 256
_TEXTS_PER_LABEL_AND_STEP = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights, word and trigram embeddings, and lookups from word hash to evidence and embedding row."""

    network: gru.Weights
    embeddings: gru.Weights
    evidence: np.ndarray
    word_rows: np.ndarray
    prior_log_odds: float

    def score(self, text: str | Column) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored as one empty window."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([[], *map(self.probabilities, slice_texts(texts))])
            )

        return toxicity(whole_text(text))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        words = plain_words(texts)
        windows, window_offsets = _build_windows(words.per_text)
        encoded = pa.array(words.hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        inputs = _Inputs(
            self,
            words,
            unique_indices,
            self.evidence[_hash_slots(words, unique_indices)],
        )
        log_odds = _window_log_odds(
            self.network, inputs.features, np.append(codes, -1)[windows]
        )
        max_log_odds = np.maximum.reduceat(log_odds, window_offsets).astype(np.float64)
        return logistic(max_log_odds + self.prior_log_odds)


def train(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4000,
    bytes_per_label: int = 2**24,
    steps: int = 300,
) -> ToxicityModel:
    """Train on a bounded sample of the documents that ``labels`` marks as toxic (``label`` 1) or non-toxic (0).

    Training is deterministic. Texts are deduplicated; null labels and other columns are ignored.
    If either class is missing, every text is scored with the smoothed fraction of toxic labels.
    """
    fit_fn = partial(fit, steps=steps)
    return ToxicityModel(
        **fit_on_sample(documents, labels, rows_per_label, bytes_per_label, fit_fn)
    )


def fit(sample: LabelledSample, steps: int, seed: int = 0) -> ToxicityModel:
    rng = np.random.default_rng(seed)
    counts = _WordCounts(sample)
    vocab_sizes = {"words": _FREQUENT_WORDS + 1, "trigrams": _TRIGRAM_SLOTS}
    embeddings = {
        name: np.zeros((size, _EMBEDDING), np.float32)
        for name, size in vocab_sizes.items()
    }
    network = gru.init_weights(_NUM_FEATURES, _UNITS, rng)
    model = ToxicityModel(
        network,
        embeddings,
        counts.evidence(),
        counts.frequent_rows(),
        sample.prior_log_odds(),
    )
    if not sample.has_both_labels():
        network["output"][:] = 0
        return model

    indices_by_label = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    network_optimiser = gru.Adam(network)
    embedding_optimiser = gru.Adam(embeddings)
    for step in range(steps):
        batch_indices = np.concatenate(
            [
                rng.choice(indices, _TEXTS_PER_LABEL_AND_STEP)
                for indices in indices_by_label
            ]
        )
        words = plain_words(sample.texts.take(batch_indices))
        labels = sample.labels[batch_indices]
        evidence = counts.evidence_without(
            _hash_slots(words), np.repeat(labels, words.per_text)[:, None]
        )
        # During warm-up the network's scores are unreliable, so select windows by evidence alone.
        windows = _select_most_toxic_windows(
            model, words, evidence, by_network=step >= steps // 3
        )
        inputs = _Inputs(
            model, words, windows[windows >= 0], evidence[windows[windows >= 0]]
        )
        feature_indices = np.where(
            windows >= 0, np.cumsum(windows >= 0).reshape(windows.shape) - 1, -1
        )
        trace = gru.forward(network, inputs.features[feature_indices.T])
        d_log_odds = ((logistic(trace.log_odds) - labels) / len(labels)).astype(
            np.float32
        )
        gradients, d_features = gru.backward(network, trace, d_log_odds)
        learning_rate = 0.03 * (1 - step / steps)
        network_optimiser.step(gradients, learning_rate)
        # Use a lower learning rate for the embeddings to avoid overfitting to individual texts.
        embedding_optimiser.step(
            inputs.gradients(d_features.swapaxes(0, 1)[windows >= 0]),
            learning_rate / 300,
        )
    return model


class _WordCounts:
    """Per-label document frequencies of the hashed words in a sample."""

    def __init__(self, sample: LabelledSample):
        self._held = np.zeros((2, _WORD_SLOTS), np.float32)
        row_offset = 0
        for words in map(plain_words, slice_texts(sample.texts)):
            row_slot_keys = np.sort(
                (row_offset + parent_indices(words.per_text)[:, None]) * _WORD_SLOTS
                + _hash_slots(words),
                axis=None,
            )
            rows, slots = np.divmod(
                row_slot_keys[run_start_mask(row_slot_keys)], _WORD_SLOTS
            )
            np.add.at(
                self._held.ravel(),
                sample.labels[rows] * _WORD_SLOTS + slots,
                np.float32(1),
            )
            row_offset += len(words.per_text)
        self._toxic_share = float((self._held[1].sum() + 1) / (self._held.sum() + 2))

    def frequent_rows(self) -> np.ndarray:
        totals = self._held.sum(axis=0)
        embedding_rows = np.zeros(_WORD_SLOTS, np.int16)
        eligible_slots = np.flatnonzero(totals[: _WORD_SLOTS // 2] >= 5)
        frequent_slots = eligible_slots[
            np.argsort(-totals[eligible_slots], kind="stable")[:_FREQUENT_WORDS]
        ]
        embedding_rows[frequent_slots] = np.arange(1, len(frequent_slots) + 1)
        return embedding_rows

    def evidence(self) -> np.ndarray:
        return self._evidence(*self._held).astype(np.float16)

    def evidence_without(self, slots: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute leave-one-out evidence, excluding each word's own text to match inference on unseen texts."""
        return self._evidence(
            self._held[0, slots] - (labels == 0), self._held[1, slots] - (labels == 1)
        )

    def _evidence(
        self, clean_counts: np.ndarray, toxic_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the log odds ratio, floored at 0 and smoothed with eight pseudo-counts split by class share."""
        toxic_share = self._toxic_share
        return np.maximum(
            np.log(
                (toxic_counts / toxic_share + 8)
                / (clean_counts / (1 - toxic_share) + 8)
            ),
            0,
        )


class _Inputs:
    """The input ``features`` of the selected words, followed by a row of zeros for padding."""

    def __init__(
        self,
        model: ToxicityModel,
        words: Words,
        word_indices: np.ndarray,
        evidence: np.ndarray,
    ):
        self._embeddings = model.embeddings
        self._lengths = words.lengths[word_indices]
        # One trigram is centred on each byte, so the surrounding spaces act as word boundary markers.
        trigrams = (
            uint64_windows(words.data)[
                concat_ranges(words.starts[word_indices] - 1, self._lengths)
            ]
            & 0xFFFFFF
        )
        self._rows = {
            "words": model.word_rows[_hash_slots(words, word_indices)[:, 0]],
            "trigrams": (mix64(trigrams) % _TRIGRAM_SLOTS).view(np.int64),
        }
        trigram_means = (
            np.add.reduceat(
                self._embedded("trigrams"), lengths_to_offsets(self._lengths)[:-1]
            )
            / self._lengths[:, None]
        )
        self.features = np.zeros((len(word_indices) + 1, _NUM_FEATURES), np.float32)
        self.features[:-1] = np.column_stack(
            [self._embedded("words"), trigram_means, evidence]
        )

    def gradients(self, d_features: np.ndarray) -> gru.Weights:
        d_trigrams = np.repeat(
            d_features[:, _EMBEDDING:-2] / self._lengths[:, None], self._lengths, axis=0
        )
        gradients = {}
        for name, d_rows in (
            ("words", d_features[:, :_EMBEDDING]),
            ("trigrams", d_trigrams),
        ):
            size = len(self._embeddings[name])
            gradients[name] = np.column_stack(
                [np.bincount(self._rows[name], column, size) for column in d_rows.T]
            )
        return gradients

    def _embedded(self, name: str) -> np.ndarray:
        return self._embeddings[name].take(self._rows[name], axis=0)


def _hash_slots(
    words: Words, word_indices: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Hash each selected word to a slot in the lower half of the table, and its stem to one in the upper half."""
    stem_bits = 8 * np.minimum(words.lengths[word_indices], _STEM_BYTES).view(np.uint64)
    stem_hashes = mix64(
        uint64_windows(words.data)[words.starts[word_indices]] << (64 - stem_bits)
    )
    half_size = _WORD_SLOTS // 2
    return (
        np.column_stack([words.hashes[word_indices], stem_hashes]).view(np.int64)
        & (half_size - 1)
    ) + [0, half_size]


def _build_windows(words_per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices of all windows (-1 for padding) and the index of each text's first window.

    The last window of a text is aligned to the end of that text.
    """
    last_starts = np.maximum(words_per_text - WINDOW_WORDS, 0)
    window_counts = -(-last_starts // STRIDE_WORDS) + 1
    text_indices = parent_indices(window_counts)
    offsets = lengths_to_offsets(words_per_text)
    starts = offsets[text_indices] + np.minimum(
        local_indices(window_counts) * STRIDE_WORDS, last_starts[text_indices]
    )
    windows = starts[:, None] + np.arange(WINDOW_WORDS)
    return (
        np.where(windows < offsets[text_indices + 1, None], windows, -1),
        lengths_to_offsets(window_counts)[:-1],
    )


def _window_log_odds(
    network: gru.Weights, features: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    def score_batches() -> Iterator[np.ndarray]:
        for start in range(0, len(windows), _WINDOWS_AT_ONCE):
            yield gru.forward(
                network,
                features.take(windows[start : start + _WINDOWS_AT_ONCE].T, axis=0),
            ).log_odds

    return np.concatenate(list(score_batches()))


def _select_most_toxic_windows(
    model: ToxicityModel, words: Words, evidence: np.ndarray, by_network: bool
) -> np.ndarray:
    windows, window_offsets = _build_windows(words.per_text)
    if by_network:
        features = _Inputs(model, words, np.arange(len(evidence)), evidence).features
        window_scores = _window_log_odds(model.network, features, windows)
    else:
        window_scores = np.append(np.sum(evidence**4, axis=1), 0)[windows].sum(axis=1)
    return windows[
        window_offsets
        + [scores.argmax() for scores in np.split(window_scores, window_offsets[1:])]
    ]
