import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from freightlens.llm.bpe import Vocabulary, decode, encode
from freightlens.llm.pretokenise import SPLIT_PATTERN, split_words, split_at_spaces
from tests.llm.corpus import (
    documents,
    sort_rows,
    prose,
    tokenizer_path,
    collect_sorted_tuples,
)
from tests.support import final_plan

_EDGE_CASE_FRAGMENTS = [
    *" '\n\t\r\x0b\x1c\x85\xa0\u2003\0stdmaS1٣½.!é漢😀\u0301",
    "  ",
    "re",
    "ve",
    "ll",
    "'s",
]
_TEXTS = st.lists(
    st.lists(
        st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"),
        max_size=12,
    ).map("".join)
)

SMALL_VOCABULARY = Vocabulary(
    {bytes([byte]): byte for byte in range(256)}
    | {b"aa": 256, b"ab": 257, b"aaa": 258, b"xyz": 259}
)


@settings(max_examples=600, deadline=None, database=None)
@given(_TEXTS)
def test_words_match_split_pattern_and_never_span_chunks(texts):
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert (
        split_words(pa.array(texts, pa.string()))
        .cast(pa.list_(pa.string()))
        .to_pylist()
        == expected
    )
    chunks_per_text = split_at_spaces(pa.array(texts, pa.string())).to_pylist()
    assert [
        [word for chunk in chunks for word in regex.findall(SPLIT_PATTERN, chunk)]
        for chunks in chunks_per_text
    ] == expected


def test_token_ids_match_tiktoken_and_round_trip(spark):
    vocabulary = Vocabulary.from_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    vocabulary_text = " ".join(
        token.decode(errors="ignore") + "ne" for token in list(vocabulary.ranks)[::9]
    )
    texts = [
        None,
        "",
        " \n\n  x\t",
        "I'll've 'S 12345 😀漢字\0",
        "<|endoftext|>",
        "a" * 30_001,
        " " * 5_000,
        "=-" * 900,
    ]
    rows = [
        *enumerate([*texts, vocabulary_text, prose(1, 30_000)]),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
    ]
    reference_tokenizer = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )

    encoded_df = encode(documents(spark, rows), vocabulary)
    assert collect_sorted_tuples(decode(encoded_df, vocabulary)) == sort_rows(
        (doc_id, reference_tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 30, 10_000])
def test_tied_pairs_merge_leftmost_first_at_any_broadcast_limit(
    spark, max_broadcast_bytes
):
    rows = [(1, "aaaaa"), (2, "aab.aab.xyz"), (3, "xyzz")]
    assert collect_sorted_tuples(
        encode(documents(spark, rows), SMALL_VOCABULARY, max_broadcast_bytes)
    ) == [
        (1, [256, 258]),
        (2, [256, 98, 46, 256, 98, 46, 259]),
        (3, [120, 121, 122, 122]),
    ]


def test_decode_skips_unknown_ids_and_preserves_partial_utf8(spark):
    ids_df = spark.sql(
        "SELECT * FROM VALUES (array(256, 999, NULL, -1, 195)), (array()), (NULL) AS t(ids)"
    )
    assert collect_sorted_tuples(decode(ids_df, SMALL_VOCABULARY), "decoded") == [
        (None,),
        (b"",),
        (b"aa\xc3",),
    ]


def test_invalid_utf8_is_encoded_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert collect_sorted_tuples(encode(invalid_df, SMALL_VOCABULARY)) == [
        (1, list("a\ufffd".encode()))
    ]


def test_vocabulary_is_not_inlined_in_query_plan(spark):
    assert "616161" not in final_plan(
        decode(encode(documents(spark, [(1, "a")]), SMALL_VOCABULARY), SMALL_VOCABULARY)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(encode(documents(spark, []), SMALL_VOCABULARY)) == []


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
