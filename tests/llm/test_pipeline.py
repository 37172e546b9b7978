"""Test the corpus pipeline. The low-quality text and the password are synthetic test data."""

import hashlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from freightlens.session import stage
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    prose,
    table,
    collect_sorted_tuples,
)

BENCHMARK_ITEM = prose("item", 30)
CLEAN_DOCS = [(doc_id, prose(doc_id, 150)) for doc_id in range(80)]
LOW_QUALITY_DOCS = [
    (doc_id, prose(doc_id).replace(" ", "### ")) for doc_id in range(100, 140)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, CLEAN_DOCS[1][1]),
    (201, replace_random_words(CLEAN_DOCS[2][1], 1, 2)),
]
CONTAMINATED_DOC = (202, f"{prose(202)} {BENCHMARK_ITEM}")
SECRET = (203, f"{prose(203, 150)} password=made-up-123")
MASKED = (203, f"{prose(203, 150)} [SECRET]")
EDGE_CASE_DOCS = [(None, prose(204, 150)), (205, prose(205, 30_000))]
BLANK_DOCS = [(206, None), (207, "")]


def corpus(spark, rows):
    return documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    label_rows = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    corpus(
        spark,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            SECRET,
            *EDGE_CASE_DOCS,
        ],
    ).write.parquet(f"{input_dir}/documents.parquet")
    table(spark, label_rows, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    table(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, corpus_dir):
    expected = (
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in [*CLEAN_DOCS, MASKED, *EDGE_CASE_DOCS]
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "decoded_sha256"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "name, given, kept",
    [
        ("quality", [*LOW_QUALITY_DOCS, *DUPLICATE_DOCS], DUPLICATE_DOCS),
        ("near_duplicates", [*DUPLICATE_DOCS, *BLANK_DOCS], BLANK_DOCS),
        (
            "decontamination",
            [CONTAMINATED_DOC, CONTAMINATED_DOC, *DUPLICATE_DOCS, *BLANK_DOCS],
            [*DUPLICATE_DOCS, *BLANK_DOCS],
        ),
        ("secrets", [SECRET, SECRET, *BLANK_DOCS], [MASKED, MASKED, *BLANK_DOCS]),
    ],
)
def test_stage_returns_expected_rows_with_all_columns(
    spark, corpus_dir, name, given, kept
):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, corpus(spark, [*CLEAN_DOCS, *EDGE_CASE_DOCS, *given]), corpus_dir
    )
    expected_df = corpus(spark, [*CLEAN_DOCS, *EDGE_CASE_DOCS, *kept])
    assert (result_df.dtypes, collect_sorted_tuples(result_df)) == (
        expected_df.dtypes,
        collect_sorted_tuples(expected_df),
    )


def test_quality_filter_treats_null_and_empty_texts_the_same(spark, corpus_dir):
    assert corpus_pipeline.keep_good_quality(
        spark, corpus(spark, BLANK_DOCS), corpus_dir
    ).count() in (0, len(BLANK_DOCS))


def test_all_stages_handle_empty_input(spark, corpus_dir):
    docs_df = corpus(spark, [])
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, corpus_dir))
    assert docs_df.isEmpty()
