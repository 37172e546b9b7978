import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightlens.llm.difference_cover import COVER, PERIOD, SuffixSorter
from freightlens.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    prose,
    collect_sorted_tuples,
)
from tests.support import final_plan


def brute_force_suffix_dedup(rows, min_length=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[start : start + min_length], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = b"x" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sort_rows(results)


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 40, b"a" * 70, bytes(45)])
    ).map(b"".join)
)
def test_buckets_concatenate_to_suffix_array_with_long_common_prefixes(text):
    buckets = SuffixSorter(text).buckets(np.arange(len(text)), bucket_size=64)
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def edge_case_rows():
    passage = prose(0, 40)
    min_length_text = "".join(random.Random(1).choices("abcdefgh", k=50))
    texts = [
        None,
        "",
        "short",
        "short",
        f"<{min_length_text}>",
        f"[{min_length_text}]",
        f"({min_length_text[:49]})",
        min_length_text,
        min_length_text[:25],
        min_length_text[25:],
    ]
    texts += [
        "a" * 70_000,
        "a" * 49,
        "b" + "a" * 300,
        "é" * 40,
        "ũ" + "é" * 30,
        prose(2) * 3,
        prose(3, 20_000),
    ]
    texts += [
        replace_random_words(prose(3, 20_000), 1, 1_500),
        *(replace_random_words(prose(4), seed, seed % 5) for seed in range(25)),
    ]
    texts += [f"{prose(seed, 9)} {passage} {prose(-seed, 9)}" for seed in range(10, 50)]
    rows = [(7 * index % 101 - 20, text) for index, text in enumerate(texts)]
    return [
        *rows,
        (None, passage),
        (None, prose(5)),
        (200, prose(5)),
        (200, prose(5)),
        (200, prose(5) + passage),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"bytes_per_bucket": 30_000, "hot_anchor_texts": 3}]
)
def test_edge_cases_match_brute_force(spark, as_if_large, options):
    assert collect_sorted_tuples(
        remove_duplicate_substrings(documents(spark, edge_case_rows()), **options)
    ) == brute_force_suffix_dedup(edge_case_rows())


def test_dense_random_matches_with_custom_min_length(spark):
    rows = [
        (seed, "".join(random.Random(seed).choices("ab", k=400))) for seed in range(60)
    ]
    assert collect_sorted_tuples(
        remove_duplicate_substrings(documents(spark, rows), min_length=17)
    ) == brute_force_suffix_dedup(rows, 17)


def test_reuses_text_shuffle_exchange(spark, as_if_large, tmp_path):
    documents(spark, [(1, prose(1)), (2, prose(1) + " more")]).write.parquet(
        f"{tmp_path}/documents"
    )
    assert "ReusedExchange" in final_plan(
        remove_duplicate_substrings(spark.read.parquet(f"{tmp_path}/documents"))
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_text(spark, rows):
    assert collect_sorted_tuples(
        remove_duplicate_substrings(documents(spark, rows))
    ) == brute_force_suffix_dedup(rows)
