"""Tokenise batches of texts into 64-bit word hashes without allocating a Python object per word."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from freightlens.llm.arrays import (
    byte_lengths,
    uint64_windows,
    mix64,
    lengths_to_offsets,
    parent_indices,
    local_indices,
)

_SPACE = ord(" ")
_NORMALISE_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t\n\v\f\r".encode(), f"{ascii_lowercase}     ".encode()
)
_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """The words of a batch in order: their byte ranges in ``data``, their hashes and the word count per text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    return _tokenise(texts, _NORMALISE_TABLE)


def plain_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of Unicode letters, marks and digits."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return _tokenise(pc.replace_substring(texts, "ß", "ss"), _ALPHANUMERIC_TABLE)


def _tokenise(texts: pa.Array, translation_table: bytes) -> Words:
    data = b" ".join([b"", *texts.cast(pa.binary()).to_pylist(), b""]).translate(
        translation_table
    )
    is_space = np.frombuffer(data, np.uint8) == _SPACE
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    words_per_text = np.diff(
        np.searchsorted(starts, lengths_to_offsets(byte_lengths(texts) + 1))
    )
    return Words(
        data, starts, lengths, _hash_words(data, starts, lengths), words_per_text
    )


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte chunks, each salted with its distance from the word's end."""
    byte_windows = uint64_windows(data)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = byte_windows[positions] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_word_indices] - 1) >> 3
    word_indices = long_word_indices[parent_indices(num_extra_chunks)]
    offsets = 8 * local_indices(num_extra_chunks) + 8
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
    )
    return hashes
