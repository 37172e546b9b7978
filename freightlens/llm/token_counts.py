"""Token counting with a digest-keyed cache, so recounting a mostly unchanged corpus is cheap.

The cache is a table of counts keyed by text digest and tokenizer digest. Only digests are shuffled to find
cache misses. One copy of each uncached text is encoded, and its count is appended to the cache.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from freightlens.llm.arrays import slice_batches, lengths_to_offsets, slice_texts
from freightlens.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    null_safe_join,
    whole_text,
)
from freightlens.llm.pretokenise import split_at_spaces
from freightlens.session import stage
from freightlens.sources.tables import Table

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
# Limit the batch size, since the tokenizer libraries use over 100 bytes of memory per token.
_LIBRARY_SLICE_BYTES = 2**17
_CHUNK_CACHE_BYTES = 2**24

TokenCounter = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file and the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> Self:
        if Path(path).suffix not in _LIBRARIES:
            raise ValueError(
                f"A tokenizer file ends in {' or '.join(_LIBRARIES)}, unlike {path}."
            )
        return cls(_LIBRARIES[Path(path).suffix], Path(path).read_bytes())

    def version(self) -> str:
        """Hash everything besides the text that affects a count: the library, its version and the file contents."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def counter(self) -> TokenCounter:
        """Build a token counter that excludes BOS, EOS and padding tokens and does not truncate."""
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return _make_text_counter(
                lambda texts: processor.encode(texts, num_threads=1)
            )
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        counter = _make_text_counter(
            lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )
        return (
            _make_cached_chunk_counter(counter)
            if _splits_at_spaces(tokenizer)
            else counter
        )


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] = whole_text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full text after applying ``normalise``.

    Both the digest and the count use the normalised text, so cached counts are valid under any normalisation.
    The default only replaces nulls with empty strings and repairs invalid UTF-8, since case and whitespace
    affect counts. Empty texts have zero tokens. Each input row produces one output row, including duplicates
    and rows with a null id; other columns are ignored. New counts are appended atomically. The cache does not
    support concurrent writers.
    """
    texts = select_id_and_text(documents).withColumn(
        "text", whole_text(normalise(F.col("text")))
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = stage(
        texts.select(
            "doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")
        )
    )
    cache = Table(documents.sparkSession, cache_dir)
    version = tokenizer.version()

    def read_cached_counts() -> DataFrame:
        return cache.read().filter(F.col("tokenizer_version") == version)

    misses = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    misses = stage(
        misses.join(read_cached_counts(), "digest", "left_anti")
        if cache.exists()
        else misses
    )
    if not cache.exists() or not misses.isEmpty():
        # Including doc_id in the join key selects one copy of each text and avoids skew from heavily duplicated texts.
        uncached_texts = null_safe_join(
            texts, broadcast_if_small(misses), ["doc_id", "digest"], "left_semi"
        )
        cache.append(
            _encode_and_count(uncached_texts, tokenizer)
            .distinct()
            .withColumn("tokenizer_version", F.lit(version))
        )
    return digests.join(read_cached_counts(), "digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _encode_and_count(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, but by default the library starts a thread for every core on the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = tokenizer.counter()
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": counter(batch["text"])}
            )

    return texts.select("digest", "text").mapInArrow(
        count_partition_tokens, "digest binary, n_tokens long"
    )


def _make_text_counter(encode: Callable[[list[str]], list]) -> TokenCounter:
    def count(texts: pa.Array) -> np.ndarray:
        batches = slice_texts(texts, _LIBRARY_SLICE_BYTES)
        return np.array(
            [len(ids) for batch in batches for ids in encode(batch.to_pylist())],
            np.int64,
        )

    return count


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Check whether encoding ``split_at_spaces`` chunks separately is guaranteed to match encoding the full text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_by_regex = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    tokens_span_spaces = any(
        token.lstrip or token.rstrip or " " in token.content for token in added_tokens
    )
    return splits_by_regex and tokenizer.normalizer is None and not tokens_span_spaces


def _make_cached_chunk_counter(base_counter: TokenCounter) -> TokenCounter:
    """Build a counter that sums token counts over a text's chunks, encoding only those not in the task's cache."""
    chunk_cache, cache_bytes = {}, 0

    def count(texts: pa.Array) -> np.ndarray:
        nonlocal chunk_cache, cache_bytes
        if cache_bytes > _CHUNK_CACHE_BYTES:
            chunk_cache, cache_bytes = {}, 0
        chunks = split_at_spaces(texts)
        encoded = chunks.flatten().dictionary_encode()
        counts = np.array(
            [
                chunk_cache.get(chunk, -1)
                for chunk in encoded.dictionary.to_numpy(False)
            ],
            np.int64,
        )
        miss_indices = np.flatnonzero(counts < 0)
        new_chunks = encoded.dictionary.take(miss_indices)
        counts[miss_indices] = base_counter(new_chunks)
        chunk_cache.update(
            zip(new_chunks.to_numpy(False), counts[miss_indices].tolist(), strict=True)
        )
        cache_bytes += new_chunks.nbytes
        return np.diff(
            lengths_to_offsets(counts[encoded.indices.to_numpy()])[
                chunks.offsets.to_numpy()
            ]
        )

    return count
