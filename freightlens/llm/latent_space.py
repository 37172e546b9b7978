"""Represent passages as TF-IDF vectors and fit a latent space with a distributed randomised SVD.

The SVD follows Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011). The passage matrix
is never materialised: each task multiplies its partition's passages by a thin matrix, and the products are summed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.arrays import (
    slice_batches,
    concat_texts,
    split_at_offsets,
    lengths_to_offsets,
    parent_indices,
    local_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
    slice_texts,
)
from freightlens.llm.frames import tree_sum_partitions, whole_text
from freightlens.llm.words import plain_words

# Number of feature-hashing buckets, which bounds the size of all term-indexed tables. Term 0 is reserved for padding.
NUM_TERMS = 2**20

# Sized so that a batch of latent vectors fits in the CPU cache.
_VECTOR_BATCH_SIZE = 256


def terms_of(text: str | Column) -> Column:
    """Hash the words of the full text to term ids, packed as 32-bit integers."""

    @F.arrow_udf("binary")
    def packed_terms(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for words in map(plain_words, slice_texts(texts)):
            terms = np.maximum(words.hashes & (NUM_TERMS - 1), 1).astype(np.int32)
            chunks.append(
                split_at_offsets(terms, 4 * lengths_to_offsets(words.per_text))
            )
        return pa.concat_arrays(chunks)

    return packed_terms(whole_text(text))


def unpack_terms(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated term ids of all texts and the number of terms per text."""
    data, offsets = concat_texts(packed)
    return np.frombuffer(data, np.int32), np.diff(offsets) // 4


def slice_term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return slice_batches(batches, column="terms")


def compute_idf(corpus: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of every term from the ``terms`` column."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(NUM_TERMS, np.int64)
        for batch in slice_term_batches(batches):
            terms, lengths = unpack_terms(batch["terms"])
            doc_term_keys = np.sort(parent_indices(lengths) * NUM_TERMS + terms)
            np.add.at(
                counts, doc_term_keys[run_start_mask(doc_term_keys)] % NUM_TERMS, 1
            )
            counts[0] += len(batch)
        return counts

    counts = tree_sum_partitions(
        corpus.select("terms"), count_doc_frequencies, NUM_TERMS
    )
    idf = 1 + np.log((1 + counts[0]) / (1 + counts))
    idf[0] = 0
    return idf.astype(np.float32)


class Passages:
    """Sparse matrix of L2-normalised TF-IDF rows, one per passage. Passages cover each text with 50% overlap."""

    def __init__(
        self, terms: np.ndarray, lengths: np.ndarray, words: int, idf: np.ndarray
    ):
        stride = words // 2
        half_counts = np.maximum(-(-lengths // stride), 2) * (lengths > 0)
        half_offsets = lengths_to_offsets(half_counts)
        passage_counts = np.maximum(half_counts - 1, 0)
        self._halves = np.zeros((half_offsets[-1], stride), np.int32)
        self._halves.ravel()[concat_ranges(half_offsets[:-1] * stride, lengths)] = terms
        self._firsts = concat_ranges(half_offsets[:-1], passage_counts)
        self.texts = parent_indices(passage_counts)
        self.starts = local_indices(passage_counts) * stride

        sorted_terms = np.sort(
            np.hstack([self._halves[self._firsts], self._halves[self._firsts + 1]])
        ).ravel()
        is_run_start = run_start_mask(sorted_terms)
        is_run_start[:: 2 * stride] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = (
            np.diff(run_starts, append=len(sorted_terms)).astype(np.float32)
            * idf[sorted_terms[run_starts]]
        )
        row_starts = np.searchsorted(
            run_starts, np.arange(0, len(sorted_terms), 2 * stride)
        )
        self._scales = (
            1 / np.sqrt(np.add.reduceat(weights * weights, row_starts))[:, None]
        )

    def __len__(self) -> int:
        return len(self._firsts)

    def times(self, columns: np.ndarray, weighted_matrix: np.ndarray) -> np.ndarray:
        """Multiply by ``weighted_matrix``, whose rows are indexed by ``columns[term]`` and already scaled by IDF."""
        sums = np.zeros((len(self._halves), weighted_matrix.shape[1]), np.float32)
        for start in range(0, len(sums), _VECTOR_BATCH_SIZE):
            batch_sums = sums[start : start + _VECTOR_BATCH_SIZE]
            for rows in columns.take(
                self._halves[start : start + _VECTOR_BATCH_SIZE].T
            ):
                batch_sums += weighted_matrix.take(rows, axis=0)
        return (sums[:-1] + sums[1:]).take(self._firsts, axis=0) * self._scales

    def add_transposed_times(
        self, columns: np.ndarray, matrix: np.ndarray, total: np.ndarray
    ) -> None:
        """Multiply the transpose by ``matrix`` and add it to ``total`` in place. The caller must scale rows by IDF."""
        half_vectors = np.zeros((len(self._halves), matrix.shape[1]), np.float32)
        half_vectors[self._firsts] = matrix * self._scales
        half_vectors[1:] += half_vectors[:-1]
        rows = columns.take(self._halves.ravel())
        in_vocab_indices = np.flatnonzero(rows)
        entries = np.sort(
            rows[in_vocab_indices].astype(np.int64) << 32
            | in_vocab_indices // self._halves.shape[1]
        )
        starts, _ = find_runs(entries >> 32)
        for row, half_indices in zip(
            entries[starts] >> 32,
            np.split(entries & (2**32 - 1), starts)[1:],
            strict=True,
        ):
            total[row] += half_vectors.take(half_indices, axis=0).sum(axis=0)


@dataclass(frozen=True)
class LatentSpace:
    """Projection where ``columns`` maps each term to an IDF-scaled row of ``axes``. Out-of-vocabulary terms use row 0."""

    columns: np.ndarray
    axes: np.ndarray

    def vectors(self, passages: Passages) -> np.ndarray:
        return passages.times(self.columns, self.axes)


def fit_latent_space(
    corpus: DataFrame,
    queries: Passages,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    words: int,
    rank: int,
    seed: int = 0,
) -> LatentSpace:
    """Compute the leading right singular vectors of the combined query and corpus passages.

    Only terms in ``vocabulary`` are used as columns, since no other term contributes to cosine similarity with a
    query. The corpus is scaled to weigh no more than the queries, as it would otherwise dominate the fit.
    """
    columns = np.zeros(NUM_TERMS, np.int32)
    columns[vocabulary] = np.arange(1, len(vocabulary) + 1)
    idf_weights = np.append(np.float32(0), idf[vocabulary])[:, None]

    def multiply_query_transpose(matrix: np.ndarray) -> np.ndarray:
        total = np.zeros((len(idf_weights), matrix.shape[1]))
        queries.add_transposed_times(columns, matrix, total)
        return idf_weights * total

    random_matrix = np.random.default_rng(seed).standard_normal(
        (len(queries), min(rank, len(queries))), np.float32
    )
    sketch = _left_singular_vectors(multiply_query_transpose(random_matrix))
    initial_space = LatentSpace(
        columns, np.ascontiguousarray(idf_weights * sketch, np.float32)
    )

    def compute_partition_product(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(initial_space.axes.shape)
        for batch in slice_term_batches(batches):
            passages = Passages(*unpack_terms(batch["terms"]), words, idf)
            passages.add_transposed_times(
                columns, initial_space.vectors(passages), total
            )
            total[0, 0] += len(passages)
        return total

    # The otherwise unused first row stores the passage count.
    sums = tree_sum_partitions(
        corpus.select("terms"), compute_partition_product, sketch.size
    ).reshape(sketch.shape)
    gram_product = multiply_query_transpose(
        initial_space.vectors(queries)
    ) + idf_weights * sums * len(queries) / max(sums[0, 0], len(queries))
    # The Nystrom factorisation recovers the singular vectors from this single pass.
    factor = np.linalg.solve(
        np.linalg.cholesky(sketch.T @ gram_product), gram_product.T
    ).T
    return LatentSpace(
        columns,
        np.ascontiguousarray(idf_weights * _left_singular_vectors(factor), np.float32),
    )


def _left_singular_vectors(matrix: np.ndarray) -> np.ndarray:
    vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    return vectors[:, singular_values > 1e-4 * singular_values[0]]
