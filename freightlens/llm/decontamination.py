"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is compared with the items by cosine similarity in a latent space. The context around
each candidate passage is aligned with the item by longest common subsequence (LCS), then checked for the
item's answer and for long verbatim excerpts. The texts are read once and never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from freightlens.llm.frames import broadcast_if_small, null_safe_join, whole_text
from freightlens.llm.latent_space import (
    Passages,
    fit_latent_space,
    compute_idf,
    slice_term_batches,
    terms_of,
    unpack_terms,
)
from freightlens.schemas import to_ddl
from freightlens.session import create_literal_df, stage

_COSINE_BATCH_SIZE = 2**19
_LEAK_SCHEMA = {
    "doc_id": "long",
    "text_hash": "long",
    "item_id": "long",
    "overlap": "double",
    "answer_found": "boolean",
    "cosine": "double",
}


@dataclass(frozen=True)
class RetrievalConfig:
    """Retrieval settings and leak detection thresholds.

    A document leaks an item if their overlap reaches ``min_overlap``, or ``min_overlap_with_answer`` when the
    answer appears nearby. If an item has no answer, its last ``closing_words`` words are used instead.
    A verbatim match of ``min_run_words`` consecutive words is also a leak, regardless of item length. The match
    must be retrieved first, so this value should not be much smaller than the passage length.
    The benchmark is searched in blocks of about ``block_words`` words to bound memory per task.
    """

    rank: int = 128
    passage_words: int = 32
    min_cosine: float = 0.25
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    closing_words: int = 5
    block_words: int = 2**17
    min_run_words: int = 32


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: RetrievalConfig | None = None
) -> DataFrame:
    """Return one row per document and leaked item, with ``cosine``, ``overlap`` and ``answer_found``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Matching ignores case and punctuation.
    Overlap is the fraction of the item in a common subsequence, by word count or IDF weight, whichever is lower,
    so scattered common words never trigger a match. A long verbatim excerpt is a leak regardless of overlap.
    If several matches in a document tie, the first is reported.

    Null or empty texts and items with no words or ID never match. If either input is empty, so is the result.
    Duplicate rows count once. ``text_hash`` distinguishes rows with a duplicate or null ``doc_id``.
    Other columns are ignored.
    """
    config = config or RetrievalConfig()
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    items = [
        F.col("item_id").cast("long"),
        terms_of("text").alias("terms"),
        terms_of(answer).alias("answer"),
    ]
    items = (
        stage(benchmark.select(items))
        .filter("item_id IS NOT NULL AND length(terms) > 0")
        .distinct()
    )
    num_blocks = ceil(
        (items.agg(F.sum(F.length("terms"))).first()[0] or 0) / 4 / config.block_words
    )

    leak_dfs = [create_literal_df(documents.sparkSession, [], _LEAK_SCHEMA)]
    if num_blocks:
        key_cols = [
            F.col("doc_id").cast("long"),
            F.xxhash64(whole_text()).alias("text_hash"),
        ]
        corpus = stage(documents.select(*key_cols, terms_of("text").alias("terms")))
        idf = compute_idf(corpus)
        for block_id in range(num_blocks):
            block = items.filter(
                F.pmod(F.xxhash64("item_id", "terms"), F.lit(num_blocks)) == block_id
            ).toArrow()
            if block.num_rows:
                sorted_block = block.sort_by(
                    [(name, "ascending") for name in block.column_names]
                )
                leak_dfs.append(
                    stage(_search_corpus(corpus, sorted_block, idf, config))
                )
    return reduce(DataFrame.union, leak_dfs).distinct()


def drop_leaked_documents(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` that have no match in ``leaks``, preserving all columns."""
    leak_keys = stage(
        leaks.select(F.struct("doc_id", "text_hash").alias("_leaking")).distinct()
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(whole_text()).alias("text_hash"),
    )
    keyed_df = documents.select(F.struct("*").alias("row"), join_key.alias("_leaking"))
    return null_safe_join(
        keyed_df, broadcast_if_small(leak_keys), ["_leaking"], "left_anti"
    ).select("row.*")


def subsequence_overlap(
    item: np.ndarray, weights: np.ndarray, text: np.ndarray
) -> float:
    """Return the fraction of the item in its LCS with the text, unweighted or weighted, whichever is lower."""
    gains = np.stack(
        [np.full(len(item), 1 / len(item)), weights / weights.sum(dtype=np.float64)],
        axis=1,
    )
    dp = np.zeros((2, len(text) + 1))
    for term, gain in zip(item, gains[:, :, None], strict=True):
        np.maximum.accumulate(
            np.maximum(dp[:, 1:], dp[:, :-1] + gain * (text == term)),
            axis=1,
            out=dp[:, 1:],
        )
    return round(float(dp[:, -1].min()), 6)


def _search_corpus(
    corpus: DataFrame, block: pa.Table, idf: np.ndarray, config: RetrievalConfig
) -> DataFrame:
    terms, lengths = unpack_terms(block["terms"].combine_chunks())
    queries = Passages(terms, lengths, 2 * config.passage_words, idf)
    space = fit_latent_space(
        corpus, queries, np.unique(terms), idf, config.passage_words, config.rank
    )
    # Rescale so that a passage identical to the query has a cosine of 1 despite the low-rank truncation.
    query_vectors = space.vectors(queries)
    query_vectors /= np.maximum(
        np.square(query_vectors).sum(axis=1, keepdims=True), 1e-9
    )
    items = _BenchmarkBlock(block, idf, config)
    query_to_item = queries.texts

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_term_batches(batches):
            terms, lengths = unpack_terms(batch["terms"])
            passages, best_matches = (
                Passages(terms, lengths, config.passage_words, idf),
                {},
            )
            index = _TextIndex(terms, lengths, wanted=space.columns.take(terms) > 0)
            for hits, query_idx, cosines in _find_similar_pairs(
                space.vectors(passages), query_vectors, config.min_cosine
            ):
                rows = passages.texts[hits]
                for hit, item_id, leak in items.leaks(
                    query_to_item[query_idx], index, rows, passages.starts[hits]
                ):
                    if leak > best_matches.get((rows[hit], item_id), (0,))[:2]:
                        best_matches[rows[hit], item_id] = (
                            *leak,
                            round(min(float(cosines[hit]), 1.0), 3),
                        )
            if best_matches:
                rows, *leak_cols = map(
                    pa.array,
                    zip(
                        *(key + leak for key, leak in best_matches.items()), strict=True
                    ),
                )
                key_cols = [batch[name].take(rows) for name in ("doc_id", "text_hash")]
                yield pa.record_batch([*key_cols, *leak_cols], list(_LEAK_SCHEMA))

    return corpus.mapInArrow(search_partition, to_ddl(_LEAK_SCHEMA))


def _find_similar_pairs(
    vectors: np.ndarray, queries: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (vector indices, query indices, cosines) for pairs that reach ``min_cosine``, in bounded batches."""
    batch_size = ceil(_COSINE_BATCH_SIZE / len(queries))
    for start in range(0, len(vectors), batch_size):
        cosines = (vectors[start : start + batch_size] @ queries.T).ravel()
        hits = np.flatnonzero(cosines >= min_cosine)
        yield start + hits // len(queries), hits % len(queries), cosines[hits]


class _TextIndex:
    """The terms of a batch of texts, with a positional index of those selected by the ``wanted`` mask."""

    def __init__(self, terms: np.ndarray, lengths: np.ndarray, wanted: np.ndarray):
        self.terms = terms
        self.bounds = lengths_to_offsets(lengths)
        positions = np.flatnonzero(wanted)
        self._index = np.append(
            np.sort(terms[positions].astype(np.int64) << 32 | positions), 2**62
        )

    def hold(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return whether each term occurs within its ``[start, end)`` range."""
        keys = terms.astype(np.int64) << 32
        return self._index[np.searchsorted(self._index, keys | starts)] < keys | ends


class _BenchmarkBlock:
    """A block of benchmark items against which candidate matches are verified."""

    def __init__(self, block: pa.Table, idf: np.ndarray, config: RetrievalConfig):
        self._ids = block["item_id"].to_pylist()
        self._rules = config
        self._terms, self._lengths = unpack_terms(block["terms"].combine_chunks())
        self._bounds, self._weights = (
            lengths_to_offsets(self._lengths),
            idf[self._terms],
        )
        answers = (
            row["answer"] or row["terms"][-4 * config.closing_words :]
            for row in block.to_pylist()
        )
        self._answers = [np.frombuffer(answer, np.int32) for answer in answers]
        self._reaches = 3 * self._lengths // 2 + [*map(len, self._answers)]

    def leaks(
        self,
        items: np.ndarray,
        index: _TextIndex,
        rows: np.ndarray,
        passage_starts: np.ndarray,
    ) -> Iterator[tuple[int, int, tuple[float, bool]]]:
        """Yield (candidate index, item ID, (overlap, answer found)) for each confirmed leak."""
        config = self._rules
        positions = index.bounds[rows] + passage_starts
        starts = np.maximum(positions - self._reaches[items], index.bounds[rows])
        ends = np.minimum(
            positions + config.passage_words + self._reaches[items],
            index.bounds[rows + 1],
        )

        # Bag-of-words overlap is an upper bound on LCS overlap, so most candidates are pruned before alignment.
        parents = parent_indices(self._lengths[items])
        term_idx = concat_ranges(self._bounds[items], self._lengths[items])
        present = index.hold(self._terms[term_idx], starts[parents], ends[parents])
        margin = np.bincount(
            parents,
            self._weights[term_idx] * (present - config.min_overlap_with_answer + 1e-6),
        )
        # Similarly, an n-gram match requires min_run_words consecutive item words to be present.
        run_starts, run_lengths = find_runs(parents, present)
        may_share_ngram = np.zeros(len(items), bool)
        may_share_ngram[
            parents[
                run_starts[present[run_starts] & (run_lengths >= config.min_run_words)]
            ]
        ] = True
        for hit in np.flatnonzero((margin >= 0) | may_share_ngram):
            item = items[hit]
            context = index.terms[starts[hit] : ends[hit]]
            span = slice(self._bounds[item], self._bounds[item + 1])
            overlap = subsequence_overlap(
                self._terms[span], self._weights[span], context
            )
            answer_found = _contains_phrase(context, self._answers[item])
            overlaps = overlap >= (
                config.min_overlap_with_answer if answer_found else config.min_overlap
            )
            if overlaps or (
                may_share_ngram[hit]
                and _has_common_ngram(self._terms[span], context, config.min_run_words)
            ):
                yield hit, self._ids[item], (overlap, answer_found)


def _has_common_ngram(item: np.ndarray, text: np.ndarray, n: int) -> bool:
    def iter_ngrams(terms: np.ndarray) -> Iterator[bytes]:
        return (
            terms[start : start + n].tobytes() for start in range(len(terms) - n + 1)
        )

    return not set(iter_ngrams(item)).isdisjoint(iter_ngrams(text))


def _contains_phrase(text: np.ndarray, phrase: np.ndarray) -> bool:
    return len(text) >= len(phrase) and bool(
        (sliding_window_view(text, len(phrase)) == phrase).all(axis=1).any()
    )
