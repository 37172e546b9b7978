import random
import time
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from freightlens.llm.jaccard_join import (
    _bundle_candidates,
    _compute_text_stats,
    _count_shingles,
    count_near_duplicates,
    deduplicate_by_group,
    cluster_near_duplicates,
)
from freightlens.llm.pigeonhole import Partitioning, TokenSets
from freightlens.llm.sightings import tag_with_text_hash
from tests.llm.corpus import (
    WORDS,
    documents,
    replace_random_words,
    sort_rows,
    prose,
    collect_sorted_tuples,
)
from tests.support import measure_shuffle_bytes


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_groups(rows, width=5, threshold=Fraction(3, 4)):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(left & right)
        if (
            overlap
            and group_ids[a] != group_ids[b]
            and overlap >= threshold * (len(left) + len(right) - overlap)
        ):
            low, high = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return sort_rows(
        (doc_id, len(shingle_set), group_ids[doc_id])
        for doc_id, shingle_set in shingle_sets
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_share_a_signature_regardless_of_probe_costs(threshold):
    rng = np.random.default_rng(1)
    partitioning = Partitioning(threshold)
    for union_size in [*range(1, 120)] * 4:
        tokens = rng.integers(-(2**63), 2**63, union_size)
        num_differing = int(union_size * (1 - threshold))
        only_in_smaller = rng.integers(num_differing // 2 + 1)
        larger = tokens[only_in_smaller:]
        smaller = tokens[: union_size - num_differing + only_in_smaller]
        _, postings = partitioning.postings(
            TokenSets(smaller, np.array([len(smaller)]))
        )
        _, probes = partitioning.probes(
            TokenSets(larger, np.array([len(larger)])), lambda s: 10 ** (s % 7)
        )
        assert set(postings) & set(probes)


def test_probe_allocation_avoids_high_cost_segments():
    partitioning = Partitioning(Fraction(3, 4))
    token_sets = TokenSets(
        np.random.default_rng(2).integers(-(2**63), 2**63, 300), np.array([300])
    )
    hot_signatures = partitioning.segments(token_sets).subsets[::4]
    _, probes = partitioning.probes(
        token_sets, lambda signatures: 1 + 1_000 * np.isin(signatures, hot_signatures)
    )
    assert not set(probes) & set(hot_signatures)


def edge_case_rows():
    chain = prose(1, 400).split()
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one two",
        "ONE\x0btwo ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "x " * 900,
    ]
    texts += [
        "x x x x x",
        *(" ".join(WORDS[100 : 104 + size]) for size in (3, 4, 30, 40, 54)),
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 12)]
    texts += [
        replace_random_words(prose(2, 200), seed, seed % 12) for seed in range(120)
    ]
    texts += [f"{prose(3, 150)} {prose(seed, seed % 45)}" for seed in range(100, 160)]
    texts += [
        prose(4, 30_000),
        replace_random_words(prose(4, 30_000), 1, 600),
        *map(prose, range(10, 40)),
    ]
    rows = list(zip(random.Random(1).sample(range(-50, 900), len(texts)), texts))
    duplicate_id_rows = [
        (1_000, prose(5)),
        (1_000, prose(5)),
        (1_001, prose(6)),
        (1_002, prose(5)),
        (1_002, prose(6)),
    ]
    return [*rows, *duplicate_id_rows, (None, prose(5))]


@pytest.mark.parametrize("options", [{"cell_shingles": 1_500}, {"crowd_size": 10**6}])
def test_clusters_match_brute_force_on_edge_cases(spark, options):
    assert collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, edge_case_rows()), **options)
    ) == brute_force_jaccard_groups(edge_case_rows())


@pytest.mark.parametrize("options", [{"cell_shingles": 1_500}, {"crowd_size": 10**6}])
def test_near_duplicate_counts_match_brute_force_on_edge_cases_and_copies(
    spark, options
):
    rows = [
        *edge_case_rows(),
        *edge_case_rows()[40:50],
        *enumerate((text for _, text in edge_case_rows()[::7]), 2_000),
    ]
    shingle_sets = [
        set() if doc_id is None else shingles(text) for doc_id, text in rows
    ]
    match_counts = np.zeros(len(rows), int)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        match_counts[[a, b]] += overlap > 0 and 4 * overlap >= 3 * (
            len(left) + len(right) - overlap
        )
    expected = sort_rows(zip((doc_id for doc_id, _ in rows), match_counts.tolist()))
    assert (
        collect_sorted_tuples(count_near_duplicates(documents(spark, rows), **options))
        == expected
    )


def test_clusters_small_vocabulary_unigrams_at_custom_threshold(spark, as_if_large):
    rows = [
        (seed, " ".join(random.Random(seed).sample(WORDS[:40], 4 + seed % 9)))
        for seed in range(150)
    ]
    groups_df = cluster_near_duplicates(
        documents(spark, rows), shingle_words=1, threshold=0.5
    )
    assert collect_sorted_tuples(groups_df) == brute_force_jaccard_groups(
        rows, 1, Fraction(1, 2)
    )


def test_shuffle_bytes_per_shingle_stay_low_with_many_buckets(spark):
    texts_df = tag_with_text_hash(
        documents(spark, [(seed, prose(seed, 54)) for seed in range(5_000)], 1)
    ).localCheckpoint()
    assert (
        0
        < measure_shuffle_bytes(spark, _count_shingles(texts_df, 5, buckets=96).collect)
        < 7.5 * 50 * 5_000
    )


def test_counts_unique_shingles_across_batches_ignoring_exact_duplicates(spark):
    # Use enough one-word texts to trigger compaction of their batch, with the longer texts hundreds of positions apart.
    texts = [" " * count + "word" for count in range(3_000)]
    texts += [
        prose(1),
        replace_random_words(prose(1), 1, 3),
        *(prose(seed, 8) for seed in range(2, 20)),
    ]
    doc_frequencies = Counter(shingle for text in texts for shingle in shingles(text))
    rows = list(enumerate(texts + texts[-10:] * 3))
    expected = [
        (
            n,
            len(shingles(text)),
            sum(doc_frequencies[shingle] == 1 for shingle in shingles(text)),
        )
        for n, text in rows
    ]
    stats_df = _compute_text_stats(tag_with_text_hash(documents(spark, rows)), 5)
    assert collect_sorted_tuples(
        stats_df, "doc_id", "n_shingles", "n_own"
    ) == sort_rows(expected)


def test_cleans_up_shuffle_files_of_completed_steps(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    rows = [
        (seed, replace_random_words(prose(seed % 5), seed, 1)) for seed in range(15)
    ]
    existing_files = list_shuffle_files()
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    groups_df = cluster_near_duplicates(documents(spark, rows))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )
    assert (
        collect_sorted_tuples(groups_df)
        == collect_sorted_tuples(groups_df)
        == brute_force_jaccard_groups(rows)
    )


def test_large_cell_is_not_replicated_per_small_candidate(spark):
    size_expr = "IF(id = 0, 1000, 10)"
    columns = [
        "id AS family",
        "0L AS part",
        f"{size_expr} AS n_shingles",
        f"sequence(1L, {size_expr}) AS shingles",
    ]
    candidates_df = spark.range(1, 301).selectExpr(
        "id AS family", "0L AS part", "0L AS other"
    )
    bundles = collect_sorted_tuples(
        _bundle_candidates(spark.range(301).selectExpr(columns), candidates_df),
        "partners.a",
    )
    assert len(bundles) == 3
    assert sorted(family for (partners,) in bundles for family in partners) == [
        *range(1, 301)
    ]


def test_all_pairs_candidates_do_not_replicate_texts_per_pair(spark):
    texts_df = spark.range(200).selectExpr(
        "id AS family", "0L AS part", "10 AS n_shingles", "sequence(1L, 10) shingles"
    )
    candidates_df = (
        texts_df.select("family", "part")
        .join(spark.range(200).toDF("other"))
        .filter("family < other")
    )
    replicas_df = _bundle_candidates(
        texts_df, candidates_df, block_shingles=500
    ).selectExpr("inline(partners)")
    comparison_counts = [
        len(slots) for (slots,) in collect_sorted_tuples(replicas_df, "slots")
    ]
    assert len(comparison_counts) <= 4 * 200
    assert sum(comparison_counts) == 200 * 199 // 2


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (2, replace_random_words(prose(1), 1, 1)),
        (3, None),
        (4, None),
        (None, prose(1)),
    ]
    corpus = documents(spark, rows)
    deduplicated_df = deduplicate_by_group(corpus, cluster_near_duplicates(corpus))
    assert deduplicated_df.columns == corpus.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "row") == sort_rows(
        (doc_id, "clutter") for doc_id in (1, 3, 4, None)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_tables_and_blank_texts(spark, rows):
    assert collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, rows))
    ) == brute_force_jaccard_groups(rows)
    assert collect_sorted_tuples(count_near_duplicates(documents(spark, rows))) == [
        (doc_id, 0) for doc_id, _ in rows
    ]
