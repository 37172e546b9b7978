import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from freightlens.llm.threshold_search import SortedLists, quantise, top_k
from tests.llm.corpus import sort_rows, table, collect_sorted_tuples


def vectors(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force_top_k(queries, candidates, k):
    def rank_candidates(query_id, query):
        scores = (
            (-sum(x * y for x, y in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        )
        return [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(sorted(scores)[:k], 1)
        ]

    return sort_rows(hit for query in queries for hit in rank_candidates(*query))


@pytest.mark.parametrize("width, spread", [(2, 2), (12, 100)])
def test_sharded_block_search_matches_brute_force(spark, width, spread):
    rows = list(
        enumerate(
            np.random.default_rng(1).integers(-spread, spread, (300, width)).tolist(),
            -20,
        )
    )
    rows += [(400, []), (401, [0] * width), (402, [spread]), (403, [1] * 3_000)]
    queries = rows[::15] + rows[-4:]
    hits_df = top_k(
        vectors(spark, queries),
        vectors(spark, rows),
        k=5,
        shard_rows=100,
        block_rows=10,
    )
    assert collect_sorted_tuples(hits_df) == brute_force_top_k(
        dict(queries).items(), rows, 5
    )


def test_search_terminates_early_with_exact_top_k():
    matrix = np.random.default_rng(2).integers(-1_000, 1_000, (20_000, 2))
    sorted_lists = SortedLists(np.arange(len(matrix)), matrix)
    _, scores = sorted_lists.best(np.array([3, -2]), own_id=-1, k=5)
    assert scores.tolist() == sorted(matrix @ [3, -2], reverse=True)[:5]
    assert sorted_lists.rows_scored < len(matrix) / 10


def test_skips_invalid_rows_and_deduplicates_ids(spark):
    df = vectors(
        spark,
        [
            (1, [1]),
            (1, [1]),
            (2, [2]),
            (2, [3]),
            (3, None),
            (4, [None]),
            (None, [9]),
            (5, [2**40]),
        ],
    )
    assert collect_sorted_tuples(top_k(df, df, k=5)) == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert (
        collect_sorted_tuples(top_k(df, vectors(spark, []), k=5))
        == collect_sorted_tuples(top_k(vectors(spark, []), df, k=5))
        == []
    )


def test_quantise_rounds_down_and_nulls_invalid_values(spark):
    df = table(
        spark,
        [([0.5, -0.001, None, math.nan, -math.inf, 1e30],), (None,)],
        floats=pa.list_(pa.float32()),
    )
    assert collect_sorted_tuples(df.select(quantise(F.col("floats"), 256))) == [
        (None,),
        ([128, -1, None, None, None, None],),
    ]
