"""All keys, tokens and passwords here are synthetic test data and grant no access."""

import base64
import json
import random
import re
import textwrap

from freightlens.llm.secret_scan import BASE_KINDS, mask_secrets, secret_spans
from tests.llm.corpus import documents, prose, collect_sorted_tuples


def encode_der(tag, *contents):
    content = b"".join(contents)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def random_bytes(size):
    return random.Random(size).randbytes(size)


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def in_lines(data, line_break="\n"):
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def token(header, signature_bytes):
    parts = [
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RSA_KEY = encode_der(0x30, encode_der(2, b"\0"), *[encode_der(2, random_bytes(64))] * 8)
EC_KEY = encode_der(0x30, encode_der(2, b"\1"), encode_der(4, random_bytes(32)))
ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
PKCS8_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    ALGORITHM_IDENTIFIER,
    encode_der(4, encode_der(4, random_bytes(32))),
)
ENCRYPTED_PKCS8_KEY = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(4, random_bytes(90)),
)
OPENSSH_KEY = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(random_bytes(51), random_bytes(99))
)


def scan_texts(spark, texts):
    spans_by_doc = dict(
        collect_sorted_tuples(
            documents(spark, enumerate(texts)).select("doc_id", secret_spans("text"))
        )
    )
    return [
        [tuple(span.values()) for span in spans_by_doc[doc_id]]
        for doc_id in range(len(texts))
    ]


def base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: (span[1], BASE_KINDS.index(span[0])))


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "PASSWD",
        "AKIA",
        "ABCD1234",
        "0123abcd" * 2,
        "f" * 31,
        *"=:'\" \n.😀-\\n",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(1_500)
    ]
    texts += [
        "",
        prose(1, 200_000) + " secret=12345678",
        "a" * 300_000,
        "M" * 300_000,
        "e-" * 100_000,
    ]
    assert scan_texts(spark, [*texts, None]) == [*map(base_spans, texts), []]


def test_detects_structurally_valid_keys_and_tokens(spark):
    secrets = [
        ("rsa_key", in_lines(RSA_KEY)),
        ("rsa_key", in_lines(RSA_KEY, "\r\n    ")),
        ("rsa_key", in_lines(RSA_KEY, "\\n")),
        ("ec_key", EC_KEY.hex().upper()),
        ("pkcs8_key", in_lines(PKCS8_KEY)),
        ("encrypted_key", in_lines(ENCRYPTED_PKCS8_KEY, "")),
        ("openssh_key", in_lines(OPENSSH_KEY)),
        ("signed_token", token({"alg": "HS256"}, 32)),
        ("signed_token", token({"typ": "JWT", "alg": "RS256"}, 256)),
    ]
    contexts = [
        ("", ""),
        ("😀 (", ") more"),
        ("-----BEGIN KEY-----\n", "\n-----END KEY-----"),
    ]
    contexts += [
        ('"-----BEGIN KEY-----\\n', '\\n-----END KEY-----"'),
        ("k" * 20 + "\\n", "\nend"),
    ]
    cases = [
        (kind, prefix, secret, suffix)
        for kind, secret in secrets
        for prefix, suffix in contexts
    ]
    assert scan_texts(
        spark, [prefix + secret + suffix for _, prefix, secret, suffix in cases]
    ) == [
        [(kind, len(prefix), len(prefix + secret))] for kind, prefix, secret, _ in cases
    ]


def test_lookalikes_produce_no_false_positives(spark):
    public_key = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, random_bytes(33)))
    wrong_inner_length = RSA_KEY[:8] + b"\x41" + RSA_KEY[9:]
    texts = [
        *map(
            in_lines,
            [
                public_key,
                RSA_KEY[:-9],
                wrong_inner_length,
                OPENSSH_KEY[:-9],
                b"\x30" + random_bytes(200),
            ],
        )
    ]
    texts += [
        token({"alg": "HS256"}, 20),
        token({"alg": "none"}, 64),
        token({"typ": "JWT"}, 32),
    ]
    texts += ["example-subdomain.of.it"]
    assert scan_texts(spark, texts) == [[]] * len(texts)


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, f'é token = "{"ab" * 20}" and\n{in_lines(RSA_KEY)}\nend'),
        (2, "fine"),
        (2, "fine"),
        (3, ""),
        (None, None),
    ]
    masked_df = documents(spark, rows).select("doc_id", mask_secrets("text"))
    assert collect_sorted_tuples(masked_df) == [
        (1, 'é [SECRET]" and\n[SECRET]\nend'),
        *rows[1:],
    ]
    assert scan_texts(spark, []) == []
