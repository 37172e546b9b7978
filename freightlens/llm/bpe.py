"""Byte-level BPE encoding and decoding.

Merging is a Spark expression: a fold over a word's bytes that looks up pairs in a literal rank map.
It runs once per distinct repeated word in the corpus, and the results are broadcast as a size-limited lookup
table. All other words are encoded inline with the same expression. Texts are never shuffled.
"""

import base64
import hashlib
import threading
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.arrays import (
    slice_batches,
    flatten_list_array,
    lengths_to_offsets,
    to_list_array,
)
from freightlens.llm.frames import (
    select_id_and_text,
    select_most_frequent,
    get_shuffle_partitions,
)
from freightlens.llm.pretokenise import split_words
from freightlens.session import stage

_SLICE_BYTES = 2**22
_RANK_BUCKETS = 2**15

# Variables already declared in each session. Redeclaring one would reset it while another job is being planned.
_DECLARED_VARIABLES: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()
_VARIABLES_LOCK = threading.Lock()


@dataclass(frozen=True)
class Vocabulary:
    """A trained byte-level BPE vocabulary that maps each token to its rank, which is also its token id."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


def encode(
    documents: DataFrame, vocabulary: Vocabulary, max_broadcast_bytes: int = 2**27
) -> DataFrame:
    """Encode each full text, returning ``doc_id`` and token ``ids``. No special tokens are used.

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty
    text produces no tokens. Among pairs of equal rank the leftmost merges first. Other columns are ignored.
    The result does not depend on ``max_broadcast_bytes``.
    """
    texts = select_id_and_text(documents)
    rank_map = _build_rank_map(documents.sparkSession, vocabulary)
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        _encode_frequent_words(texts, rank_map, max_broadcast_bytes)
    )
    # The table has been broadcast. Release its memory, or Arrow would retain it for the rest of the session.
    pa.default_memory_pool().release_unused()

    def look_up_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_split_at_unknown_words(
                        split_words(batch["text"]), broadcast_lookup.value
                    ),
                }
            )

    def append_encoded_word(segment_ids: Column, word: Column) -> Column:
        return F.when(word.isNull(), segment_ids).otherwise(
            F.concat(segment_ids, _encode_word(word, rank_map))
        )

    segments_df = texts.mapInArrow(
        look_up_words,
        "doc_id long, stretches array<array<int>>, rare_words array<binary>",
    )
    return segments_df.select(
        "doc_id",
        F.flatten(F.zip_with("stretches", "rare_words", append_encoded_word)).alias(
            "ids"
        ),
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    Null and unknown ids are skipped, and a null array decodes to null.
    """
    id_to_token = [None] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        id_to_token[rank] = token
    # The casts are lossless. They are needed because only string arrays concatenate in linear time.
    token_lookup = _declare_session_variable(
        encoded_df.sparkSession,
        pa.array([id_to_token], pa.list_(pa.binary())),
        "array<string>",
    )
    decoded = F.array_join(
        F.transform("ids", lambda token_id: F.get(token_lookup, token_id)), ""
    )
    return encoded_df.withColumn("decoded", decoded.cast("binary"))


def _encode_word(word: Column, rank_map: Column) -> Column:
    """Encode a non-empty word as token ids by merging the lowest-ranked pairs until none can be merged.

    The accumulator tracks token boundaries as byte positions (``cuts``), and each merge removes one.
    """

    def get_rank(token: Column) -> Column:
        return F.try_element_at(
            F.get(rank_map, (F.crc32(token) % _RANK_BUCKETS).cast("int")), F.hex(token)
        )

    def get_span_ranks(cuts: Column, span_size: int) -> Column:
        """Return the rank of the ``span_size``-token span at each boundary, or null if it is not in the vocabulary."""
        return F.transform(
            cuts,
            lambda start, i: get_rank(
                F.substring(word, start, F.get(cuts, i + span_size) - start)
            ),
        )

    def merge_step(acc: Column, _: Column) -> Column:
        return F.when(
            acc["merging"],
            _let(
                get_span_ranks(acc["cuts"], 2),
                partial(_merge_lowest_rank_pairs, acc["cuts"]),
            ),
        ).otherwise(acc)

    byte_boundaries = F.sequence(F.lit(1), F.octet_length(word) + 1)
    initial_state = F.struct(
        byte_boundaries.alias("cuts"), F.lit(True).alias("merging")
    )
    merged_ids = F.aggregate(
        byte_boundaries,
        initial_state,
        merge_step,
        lambda acc: F.array_compact(get_span_ranks(acc["cuts"], 1)),
    )
    return F.when(get_rank(word).isNull(), merged_ids).otherwise(
        F.array(get_rank(word))
    )


def _merge_lowest_rank_pairs(cuts: Column, pair_ranks: Column) -> Column:
    """Merge the lowest-ranked pairs and return the updated accumulator.

    Identical pairs overlap in a run such as ``aaaa``. The leftmost pair of each run is merged. In the first
    run, every second pair is merged in the same step, so a very long run needs only a few iterations.
    """

    def merge_at_rank(min_rank: Column) -> Column:
        def has_min_rank(i: Column) -> Column:
            return F.get(pair_ranks, i).eqNullSafe(min_rank)

        def drop_boundaries(should_merge: Callable[[Column], Column]) -> Column:
            return F.filter(
                cuts, lambda _, i: ~(has_min_rank(i - 1) & should_merge(i - 1))
            )

        def merge_alternate_pairs(bounds: Column) -> Column:
            return drop_boundaries(
                lambda i: ~has_min_rank(i - 1)
                | ((i < bounds[1]) & (i % 2 == bounds[0] % 2))
            )

        run_bounds = F.filter(
            F.sequence(F.lit(0), F.size(cuts)),
            lambda i: has_min_rank(i) != has_min_rank(i - 1),
        )
        remaining_boundaries = (
            F.when(min_rank.isNull(), cuts)
            .when(
                has_min_rank(F.array_position(pair_ranks, min_rank).cast("int")),
                _let(run_bounds, merge_alternate_pairs),
            )
            .otherwise(drop_boundaries(lambda i: ~has_min_rank(i - 1)))
        )
        return F.struct(
            remaining_boundaries.alias("cuts"), min_rank.isNotNull().alias("merging")
        )

    return _let(F.array_min(pair_ranks), merge_at_rank)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _declare_session_variable(
    spark: SparkSession, value: pa.Array, data_type: str
) -> Column:
    """Store the single element of ``value`` in a session variable, which the optimiser constant-folds.

    Using ``lit`` would embed and retain megabytes of data in every string representation of the query plan.
    """
    name = f"session.bpe_{hashlib.sha256(repr(value.to_pylist()).encode()).hexdigest()[:16]}"
    with _VARIABLES_LOCK:
        if name not in (declared := _DECLARED_VARIABLES.setdefault(spark, set())):
            spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {data_type}")
            source_df = spark.createDataFrame(pa.table({"value": value}))
            spark.sql(
                f"SET VARIABLE {name} = (SELECT CAST(value AS {data_type}) FROM {{source}})",
                source=source_df,
            )
            declared.add(name)
    return F.col(f"system.{name}")


def _build_rank_map(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Map hex-encoded tokens to ranks. Spark map lookups are linear scans, so tokens are hash-bucketed into small maps."""
    buckets = [{} for _ in range(_RANK_BUCKETS)]
    for token, rank in vocabulary.ranks.items():
        buckets[zlib.crc32(token) % _RANK_BUCKETS][token.hex().upper()] = rank
    return _declare_session_variable(
        spark,
        pa.array([buckets], pa.list_(pa.map_(pa.string(), pa.int32()))),
        "array<map<string,int>>",
    )


def _encode_frequent_words(
    texts: DataFrame, rank_map: Column, max_bytes: int
) -> pa.Table:
    """Build a lookup table of the most frequent words and their token ids, limited to ``max_bytes``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                split_words(batch["text"]).flatten().value_counts().flatten(),
                ["word", "count"],
            )

    counts_df = texts.select("text").mapInArrow(count_words, "word binary, count long")
    repeated_df = stage(
        counts_df.groupBy("word").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    # In the worst case each byte becomes a 4-byte token id; the word and its ids also need one offset each.
    frequent_df = select_most_frequent(
        repeated_df, 5 * F.octet_length("word").cast("long") + 8, max_bytes
    )
    repartitioned_df = frequent_df.repartition(get_shuffle_partitions(texts), "word")
    return (
        repartitioned_df.select(
            "word", _encode_word(F.col("word"), rank_map).alias("ids")
        )
        .toArrow()
        .combine_chunks()
    )


def _split_at_unknown_words(
    words: pa.ListArray, lookup_table: pa.Table
) -> dict[str, pa.Array]:
    """For each text, return the words missing from the lookup table and the token id segments around them."""
    dict_encoded = words.flatten().dictionary_encode()
    dict_indices = (
        pc.index_in(lookup_table["word"], dict_encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    dict_index_to_row = np.full(len(dict_encoded.dictionary), -1)
    dict_index_to_row[dict_indices[dict_indices >= 0]] = np.flatnonzero(
        dict_indices >= 0
    )
    row_indices = dict_index_to_row[dict_encoded.indices.to_numpy()]
    ids, lengths = flatten_list_array(
        lookup_table["ids"].take(pa.array(row_indices, mask=row_indices < 0))
    )

    text_offsets = words.offsets.to_numpy()
    rare_indices = np.flatnonzero(row_indices < 0)
    rare_per_text = np.diff(np.searchsorted(rare_indices, text_offsets))
    segment_offsets = lengths_to_offsets(lengths)[
        np.sort(np.concatenate([text_offsets, rare_indices]))
    ]
    return {
        "stretches": to_list_array(
            to_list_array(ids, np.diff(segment_offsets)), rare_per_text + 1
        ),
        "rare_words": to_list_array(words.flatten().take(rare_indices), rare_per_text),
    }
