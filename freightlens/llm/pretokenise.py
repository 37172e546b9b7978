"""Vectorised pre-tokenisation: split batches of text into the words within which byte-level BPE merges apply."""

import numpy as np
import pyarrow as pa
import regex

from freightlens.llm.arrays import concat_texts, split_at_offsets, to_list_array

# Pre-tokenisation pattern used by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_CHAR_CLASS_PATTERN = r"(\s)|(\p{L})|(\p{N})|(.)"
_WHITE_SPACE = 1


def split_words(texts: pa.Array) -> pa.ListArray:
    """Return the matches of ``SPLIT_PATTERN`` in each text as bytes. Several times faster than running the regex."""
    data, text_offsets = concat_texts(texts)
    byte_values = np.frombuffer(data + b"\0", np.uint8)
    char_offsets = np.flatnonzero(byte_values & 0xC0 != 0x80)
    lead_bytes = byte_values[char_offsets]
    char_classes = _classify_code_points(np.arange(128))[lead_bytes & 0x7F]
    non_ascii_code_points = np.frombuffer(
        byte_values[byte_values > 0x7F].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    unique_code_points, inverse = np.unique(non_ascii_code_points, return_inverse=True)
    char_classes[lead_bytes > 0x7F] = _classify_code_points(unique_code_points)[inverse]

    is_text_start = np.zeros(len(lead_bytes), bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
    word_offsets = char_offsets[
        _word_start_mask(lead_bytes, char_classes, is_text_start)
    ]
    return to_list_array(
        split_at_offsets(data, word_offsets),
        np.diff(np.searchsorted(word_offsets, text_offsets)),
    )


def split_at_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space adjacent to a visible ASCII character.

    No match of ``SPLIT_PATTERN`` crosses such a boundary.
    """
    data, text_offsets = concat_texts(texts)
    byte_values = np.frombuffer(data + b"\0", np.uint8)
    is_boundary = np.zeros(len(byte_values), bool)
    is_boundary[text_offsets] = True
    is_visible = (byte_values > 0x20) & (byte_values < 0x7F)
    is_boundary[1:-1] |= (byte_values[1:-1] == 0x20) & (
        is_visible[:-2] | (is_visible[2:] & ~is_boundary[2:])
    )
    offsets = np.flatnonzero(is_boundary)
    return to_list_array(
        split_at_offsets(data, offsets).view(pa.string()),
        np.diff(np.searchsorted(offsets, text_offsets)),
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    match_char_class = regex.compile(_CHAR_CLASS_PATTERN).match
    return np.array(
        [match_char_class(chr(code_point)).lastindex for code_point in code_points],
        np.uint8,
    )


def _word_start_mask(
    lead_bytes: np.ndarray, char_classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a word, given their UTF-8 lead bytes and character classes."""
    is_word_start = is_text_start.copy()
    is_word_start[1:] |= char_classes[1:] != char_classes[:-1]

    # The last whitespace character before a word is a separate match, unless it is a space, which prefixes the word.
    is_whitespace = char_classes == _WHITE_SPACE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
    is_word_start[:-1] |= is_last_whitespace
    is_word_start[1:] &= ~(is_last_whitespace & (lead_bytes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start & (lead_bytes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (lead_bytes[matches + offset] == letter)
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start
