"""Test the corpus queries against simple reference implementations."""

import hashlib
import zlib

import pytest
import tiktoken
from tokenizers import Tokenizer

from freightlens.llm import queries
from freightlens.llm.frames import read_table
from freightlens.llm.pretokenise import SPLIT_PATTERN
from tests.llm import test_jaccard_join, test_secret_scan, test_suffix_dedup
from tests.llm.corpus import sort_rows, tokenizer_path, collect_sorted_tuples
from tests.support import assert_same_rows, collect_dicts, query_duckdb, read_rows


@pytest.fixture(scope="module")
def rows(data_dir):
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def test_bpe_round_trip(spark, data_dir, rows):
    ranks = queries.load_multilingual_vocabulary().ranks
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = (
        (doc_id, text, reference_tokenizer.encode_ordinary(text))
        for doc_id, text in rows
    )
    expected = (
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    )
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, data_dir)) == sort_rows(
        expected
    )


def test_repeated_passages(spark, data_dir, rows):
    deduplicated = test_suffix_dedup.brute_force_suffix_dedup(rows)
    expected = (
        (doc_id, size, size - len(retained_text), len(spans), sha256(retained_text))
        for doc_id, size, spans, retained_text in deduplicated
    )
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, data_dir)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        (queries.url_verdicts, queries.LISTED_URL_RULES_SQL),
    ],
    ids=["nearest_embeddings", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    expected = query_duckdb(data_dir, statement)
    assert_same_rows(
        collect_dicts(query(spark, data_dir).select(expected.column_names)),
        expected.to_pylist(),
    )


def test_benchmark_leaks(spark, data_dir, rows):
    items = [item["text"].lower() for item in read_rows(data_dir, "benchmark")]
    expected = (
        (doc_id, any(item in text.lower() for item in items)) for doc_id, text in rows
    )
    assert collect_sorted_tuples(
        queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated"
    ) == sort_rows(expected)


def test_secret_findings(spark, data_dir, rows):
    def build_expected_row(doc_id, text):
        spans = test_secret_scan.base_spans(text)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [span[0] for span in spans]
        return (
            doc_id,
            *map(kinds.count, ("assign", "access", "hex")),
            sha256(formatted_spans),
            formatted_spans,
        )

    assert collect_sorted_tuples(queries.secret_findings(spark, data_dir)) == sort_rows(
        build_expected_row(*row) for row in rows
    )


def test_near_duplicate_groups(spark, data_dir, rows):
    assert collect_sorted_tuples(
        queries.near_duplicate_groups(spark, data_dir)
    ) == test_jaccard_join.brute_force_jaccard_groups(rows)


@pytest.mark.parametrize(
    "query, label, threshold, accuracy",
    [
        (queries.quality_scores, "quality", 0.7, 0.95),
        (queries.toxicity_scores, "toxic", 0.3, 0.9),
    ],
)
def test_held_out_accuracy(spark, data_dir, rows, query, label, threshold, accuracy):
    scored = collect_dicts(query(spark, data_dir))
    labels_by_id = {row["doc_id"]: row[label] for row in read_rows(data_dir, "labels")}
    assert len(scored) == len(rows)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in scored
    )
    assert all(row["predicted"] == (row["score"] >= threshold) for row in scored)
    is_correct = [
        row["predicted"] == labels_by_id[row["doc_id"]]
        for row in scored
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    assert sum(is_correct) >= accuracy * len(is_correct)


def test_held_out_labels_do_not_affect_scores(spark, data_dir, tmp_path):
    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.save(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert collect_sorted_tuples(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(queries.quality_scores(spark, data_dir))


def test_document_token_counts(spark, data_dir, rows):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    counts = (
        (doc_id, len(text.encode()), len(reference_tokenizer.encode(text)))
        for doc_id, text in rows
    )
    assert collect_sorted_tuples(
        queries.document_token_counts(spark, data_dir)
    ) == sort_rows((*row, row[2] > 1024) for row in counts)
