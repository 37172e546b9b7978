"""Detect and mask secrets in text.

Matches of the three base patterns are reported directly. In addition, runs of base64 or hexadecimal digits are
decoded and reported only if they parse as a private key or a signed token, which avoids false positives on
images, certificates and public keys. Scanning is a column expression and requires no shuffle.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlens.llm.arrays import slice_texts
from freightlens.llm.frames import whole_text
from freightlens.llm.key_formats import (
    decode_base64,
    is_signed_token,
    detect_private_key,
)

Span = tuple[str, int, int]

BASE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_CHARACTERS = 8
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_LOWER_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

# An encoded run may continue across indented lines. Inside a JSON string, the line breaks are escaped.
_LINE_BREAK_PATTERN = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
_ENCODED_RUN_PATTERN = re.compile(
    rf"[\w+/-](?<!\\[nrt])[\w+/-]{{15,}}+(?:(?:\.|{_LINE_BREAK_PATTERN})[\w+/-]++)*+=?=?",
    re.ASCII,
)
_ENCODED_LINE_PATTERN = re.compile(r"\\[rn]|([\w+/-]+)=*", re.ASCII)
_ANY_HEX_PATTERN = re.compile(r"(?:[0-9A-Fa-f]{2}){32,}")
_JWT_PATTERN = re.compile(
    r"(?:(?<![\w-])|(?<=\\n))(?=(e[\w-]{15,}+)\.[\w-]++\.([\w-]++))", re.ASCII
)
# Base64 prefixes of a DER sequence and an OpenSSH key, respectively.
_KEY_PREFIXES = ("M", "b3BlbnNzaC1rZXktdjE")


def secret_spans(text: str | Column) -> Column:
    """Return an array column with the ``kind``, ``start`` and ``end`` of each secret in the full text.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans of different kinds may overlap.
    They are sorted by start, with base kinds first on ties, in ``BASE_KINDS`` order. Null or empty text
    produces an empty array.
    """
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_spans(text)
                for chunk in slice_texts(texts)
                for text in chunk.to_pylist()
            ],
            pa.list_(span_type),
        )

    return scan(whole_text(text))


def mask_secrets(text: str | Column, mask: str = "[SECRET]") -> Column:
    """Replace each secret, or group of overlapping secrets, with ``mask``. Nulls are preserved."""

    @F.arrow_udf("string")
    def apply_mask(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_text(text, mask)
                for chunk in slice_texts(texts)
                for text in chunk.to_pylist()
            ],
            pa.string(),
        )

    return F.when(F.isnotnull(text), apply_mask(whole_text(text)))


def _mask_text(text: str, mask: str) -> str:
    unmasked_parts, position = [], 0
    for _, start, end in _find_spans(text):
        if start >= position:
            unmasked_parts.append(text[position:start])
        position = max(position, end)
    return mask.join([*unmasked_parts, text[position:]])


def _find_spans(text: str) -> list[Span]:
    assignments = (
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_CHARACTERS
    )
    spans = [("assign", *match.span()) for match in assignments]
    for run in _ENCODED_RUN_PATTERN.finditer(text):
        spans += [
            (kind, run.start() + start, run.start() + end)
            for kind, start, end in _find_spans_in_run(run[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def _find_spans_in_run(run: str) -> Iterator[Span]:
    yield from (
        ("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(run)
    )
    yield from (("hex", *match.span()) for match in _LOWER_HEX_PATTERN.finditer(run))
    for match in _JWT_PATTERN.finditer(run):
        if is_signed_token(*match.groups()):
            yield "signed_token", match.start(), match.end(2)
    for match in _ANY_HEX_PATTERN.finditer(run):
        if key_info := detect_private_key(memoryview(bytes.fromhex(match[0]))):
            yield key_info[0], match.start(), match.start() + 2 * key_info[1]
    if any(prefix in run for prefix in _KEY_PREFIXES):
        yield from _find_base64_keys(run)


def _find_base64_keys(run: str) -> Iterator[Span]:
    """Yield spans of private keys starting on any line of a base64 run. A key's length determines its last line."""
    lines = [line for line in _ENCODED_LINE_PATTERN.finditer(run) if line[1]]
    encoded = "".join(line[1] for line in lines)
    position = 0
    # Four base64 characters encode three bytes, so decoding at four alignments covers every possible key start.
    decodings = [memoryview(decode_base64(encoded[shift:])) for shift in range(4)]
    for line_index, start_line in enumerate(lines):
        if start_line[1].startswith(_KEY_PREFIXES) and (
            key_info := detect_private_key(decodings[position % 4][position // 4 * 3 :])
        ):
            kind = key_info[0]
            remaining_bits = 8 * key_info[1]
            for end_line in lines[line_index:]:
                remaining_bits -= 6 * len(end_line[1])
                if remaining_bits <= 0:
                    yield kind, start_line.start(), end_line.end()
                    break
        position += len(start_line[1])
