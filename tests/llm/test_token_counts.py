import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from freightlens.llm import frames
from freightlens.llm.token_counts import TokenizerFile, count_tokens
from freightlens.sources.tables import Table
from tests.llm.corpus import (
    documents,
    sort_rows,
    prose,
    tokenizer_path,
    collect_sorted_tuples,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def collect_token_counts(
    spark, rows, cache_dir, tokenizer_name=BYTE_LEVEL_TOKENIZER, **options
):
    tokenizer = TokenizerFile.read(tokenizer_path(tokenizer_name))
    return collect_sorted_tuples(
        count_tokens(documents(spark, rows), tokenizer, str(cache_dir), **options)
    )


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_tokenizer_library(spark, tmp_path, name):
    texts = [
        None,
        "",
        " ",
        "a  b \n\n c\xa0 d ",
        "it 's it's",
        "x <|endoftext|> y<|endoftext|>",
        "😀 漢 é",
    ]
    rows = [
        *enumerate(texts),
        (10, prose(1, 40_000)),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (21, "twice"),
    ]
    full_texts = [text or "" for _, text in rows]
    if name.endswith(".json"):
        encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
            full_texts, add_special_tokens=False
        )
    else:
        encodings = SentencePieceProcessor(model_file=tokenizer_path(name)).encode(
            full_texts
        )
    expected = (
        (doc_id, len(text.encode()), len(encoding))
        for (doc_id, _), text, encoding in zip(rows, full_texts, encodings, strict=True)
    )
    assert collect_token_counts(spark, rows, tmp_path, name) == sort_rows(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    cache = Table(spark, str(tmp_path))
    collect_token_counts(spark, [(1, "old"), (2, "old")], tmp_path)
    # Cache a sentinel count that no tokenizer would return to verify that the text is not re-encoded.
    cache.replace(cache.read().withColumn("n_tokens", F.lit(99).cast("long")))
    assert collect_token_counts(spark, [(3, "old"), (4, "new")], tmp_path) == [
        (3, 3, 99),
        (4, 3, 1),
    ]
    assert collect_token_counts(spark, [(5, " old ")], tmp_path, normalise=F.trim) == [
        (5, 3, 99)
    ]
    assert (cache.read().count(), cache.current().number) == (2, 3)
    assert collect_token_counts(spark, [(3, "old")], tmp_path, "word_bpe_49k.json") == [
        (3, 3, 1)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_token_counts(spark, [], tmp_path) == []
