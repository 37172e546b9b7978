"""Detect private keys and signed tokens by their structure."""

import base64
import json

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature sizes in bytes for JSON Web Signature algorithms with fixed-length signatures.
_SIGNATURE_BYTES = {
    "HS256": 32,
    "HS384": 48,
    "HS512": 64,
    "ES256": 64,
    "ES384": 96,
    "ES512": 132,
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not, ignoring a trailing character that cannot form a byte."""
    unpadded = text.rstrip("=")
    return base64.urlsafe_b64decode(
        unpadded[: len(unpadded) - (len(unpadded) % 4 == 1)] + "=="
    )


def detect_private_key(data: memoryview) -> tuple[str, int] | None:
    """Return the type and byte length of the private key at the start of ``data``, or None if there is none."""
    try:
        return (
            _detect_openssh_key(data)
            if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC
            else _detect_der_key(data)
        )
    except ValueError:
        return None


def is_signed_token(header: str, signature: str) -> bool:
    """Check that the header is a JSON object specifying a signing algorithm and the signature length is valid for it."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    if not isinstance(algorithm, str) or algorithm.lower() == "none":
        return False
    size = len(decode_base64(signature))
    return (
        size == _SIGNATURE_BYTES[algorithm]
        if algorithm in _SIGNATURE_BYTES
        else size >= 64
    )


def _read_bytes(data: memoryview, start: int, length: int) -> memoryview:
    if start + length > len(data):
        raise ValueError("A length points past the end of its container.")
    return data[start : start + length]


def _parse_der_element(data: memoryview, start: int) -> tuple[int, memoryview, int]:
    """Return the tag, content and end offset of the DER element at ``start``."""
    tag, length = _read_bytes(data, start, 2)
    start += 2
    if length & 0x80:
        num_length_bytes = length & 0x7F
        length = int.from_bytes(_read_bytes(data, start, num_length_bytes))
        start = start + num_length_bytes
    return tag, _read_bytes(data, start, length), start + length


def _parse_der_fields(content: memoryview) -> tuple[list[int], list[memoryview]]:
    """Return the tags and values of a DER sequence's elements, which must span ``content`` exactly."""
    tags, values, offset = [], [], 0
    while offset < len(content):
        tag, value, offset = _parse_der_element(content, offset)
        tags.append(tag)
        values.append(value)
    return tags, values


def _detect_der_key(data: memoryview) -> tuple[str, int] | None:
    tag, content, end = _parse_der_element(data, 0)
    if tag != _SEQUENCE:
        return None
    tags, values = _parse_der_fields(content)
    has_version = tags[:1] == [_INTEGER] and values[0] in (b"\0", b"\1")
    if has_version and tags[:9] == [_INTEGER] * 9:
        return "rsa_key", end
    if has_version and tags == [_INTEGER] * 6:
        return "dsa_key", end
    if has_version and tags[1:2] == [_OCTETS] and len(values[1]) >= 20:
        return "ec_key", end
    if (
        has_version
        and tags[1:3] == [_SEQUENCE, _OCTETS]
        and _parse_algorithm_oid(values[1])
    ):
        return "pkcs8_key", end
    if tags == [_SEQUENCE, _OCTETS] and _parse_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "encrypted_key", end
    return None


def _parse_algorithm_oid(content: memoryview) -> bytes:
    tags, values = _parse_der_fields(content)
    return bytes(values[0]) if tags[:1] == [_OBJECT_ID] else b""


def _detect_openssh_key(data: memoryview) -> tuple[str, int] | None:
    """Detect an OpenSSH key by its layout: cipher, KDF name, KDF options, key count, public keys, private section."""

    def skip_strings(offset: int, num_strings: int) -> int:
        for _ in range(num_strings):
            offset += 4 + len(
                _read_bytes(
                    data, offset + 4, int.from_bytes(_read_bytes(data, offset, 4))
                )
            )
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    num_keys = int.from_bytes(_read_bytes(data, offset, 4))
    return ("openssh_key", skip_strings(offset + 4, num_keys + 1)) if num_keys else None
