"""Exact top-k search by inner product, using the threshold algorithm of Fagin, Lotem and Naor (2003).

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task sorts one
shard by every dimension and searches those lists for one block. Only k hits per query and shard are merged.
"""

from collections.abc import Iterator
from math import ceil, sumprod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.arrays import flatten_list_array, parent_indices, local_indices
from freightlens.session import stage

# Below this squared norm, the inner product of any two vectors fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if x is null, non-finite or overflows a long."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 2**14,
    block_rows: int = 2**12,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Shorter vectors, including empty ones, are zero-padded. Rows
    are deduplicated by id, keeping the greatest vector. A row is dropped if its id, its vector or any
    component is null, or if its norm is large enough to overflow a score. The result is empty if either
    input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = stage(_clean_vectors(queries))
    candidates = stage(_clean_vectors(candidates))
    num_blocks = max(1, ceil(queries.count() / block_rows))
    num_shards = max(1, ceil(candidates.count() / shard_rows))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = np.concatenate(
            [np.empty((3, 0), np.int64), *_search_shard(block, shard, k)], axis=1
        )
        return pa.table(list(hits), ["query_id", "vec_id", "score"])

    query_groups = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    candidate_groups = _partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """An index of a matrix's rows, sorted in ascending order by each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(vectors.T, axis=1)
        self.rows_scored = 0

    def best(
        self, query: np.ndarray, own_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, highest score first.

        Each list is scanned from the end that contributes most to the score, and every visited row is fully
        scored. The inner product with the values at the current depth is an upper bound for all unseen rows.
        """
        dimensions = np.flatnonzero(query)
        weights = query[dimensions]
        num_rows = len(self.ids)
        unseen = self.ids != own_id
        if not len(dimensions):
            ids = np.sort(self.ids[unseen])[:k]
            return ids, np.zeros_like(ids)
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        depth = 0
        while unseen.any():
            start, depth = depth, min(num_rows, 2 * depth + k)
            visited = np.zeros(num_rows, bool)
            visited[self.lists[dimensions[weights < 0], start:depth]] = True
            visited[
                self.lists[dimensions[weights > 0], num_rows - depth : num_rows - start]
            ] = True
            rows = np.flatnonzero(visited & unseen)
            unseen[rows] = False
            self.rows_scored += len(rows)
            ids, scores = _select_top_scores(
                np.append(ids, self.ids[rows]),
                np.append(scores, self.vectors[rows] @ query),
                k,
            )

            frontier = self.lists[
                dimensions, np.where(weights > 0, num_rows - depth, depth - 1)
            ]
            upper_bound = sumprod(
                self.vectors[frontier, dimensions].tolist(), weights.tolist()
            )
            # The comparison is strict because an unseen row with an equal score could win the tie-break on id.
            if len(ids) == k and upper_bound < int(scores[-1]):
                break
        return ids, scores


def _select_top_scores(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    top_indices = np.lexsort((ids, -scores))[:k]
    return ids[top_indices], scores[top_indices]


def _clean_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    df = df.filter(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _partition_and_replicate(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row to a hash bucket and replicate it for every bucket on the other side of the cogroup."""
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
    return df.withColumn(bucket_col, bucket).withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[np.ndarray]:
    if not (block.num_rows and shard.num_rows):
        return
    flat_queries = flatten_list_array(block["vector"])
    flat_candidates = flatten_list_array(shard["vector"])
    width = max(flat_queries[1].max(), flat_candidates[1].max())
    index = SortedLists(
        shard["vec_id"].to_numpy(), _to_padded_matrix(*flat_candidates, width)
    )
    for query_id, query in zip(
        block["vec_id"].to_numpy(), _to_padded_matrix(*flat_queries, width), strict=True
    ):
        ids, scores = index.best(query, query_id, k)
        yield np.stack([np.full_like(ids, query_id), ids, scores])


def _to_padded_matrix(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[parent_indices(lengths), local_indices(lengths)] = values
    return matrix
