"""Find hashes that occur in more than one text, without shuffling one row per hash.

Each hash is bucketed by its high 32 bits. Only the low 32 bits (the ``marks`` columns) are shuffled, packed into
arrays per batch and bucket. The bucket count scales with the corpus, so the false positive rate stays around
0.1% at any size. There are no false negatives, so the filter is lossless. Hashes are deduplicated within each
batch before the shuffle.

Texts are identified by ``tag``, a 64-bit hash of the full text, so exact duplicates count as one text.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.arrays import flatten_list_array, find_runs, to_list_array
from freightlens.llm.frames import select_id_and_text, get_shuffle_partitions
from freightlens.operators.skew import with_salted_aggregates
from freightlens.session import stage

OCCURRENCE_SCHEMA = (
    "bucket int, marks array<int>, tags array<long>, shared_marks array<int>"
)

_LOW_32_MASK = 2**32 - 1
_NUM_PARTS = 8


def tag_with_text_hash(documents: DataFrame) -> DataFrame:
    return select_id_and_text(documents).withColumn("tag", F.xxhash64("text"))


def find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``tag``, ``n_bytes`` and ``first_id``, the minimum id with identical text."""
    digests = texts.select(
        "doc_id",
        "tag",
        F.octet_length("text").alias("n_bytes"),
        F.sha2("text", 256).alias("digest"),
    )
    doc_metadata = with_salted_aggregates(
        stage(digests), ["digest"], "doc_id", first_id=(F.min, F.col("doc_id"))
    )
    return stage(doc_metadata.drop("digest"))


def bucket_count(doc_metadata: DataFrame, bytes_per_bucket: int) -> int:
    """Return a bucket count targeting ``bytes_per_bucket``, rounded to a multiple of the shuffle partition count."""
    num_partitions = get_shuffle_partitions(doc_metadata)
    total_bytes = doc_metadata.agg(F.sum("n_bytes")).first()[0] or 0
    return num_partitions * max(
        1, round(total_bytes / bytes_per_bucket / num_partitions)
    )


def apply_per_bucket(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str, *group_cols: str
) -> DataFrame:
    """Apply ``func`` to rows grouped by ``bucket`` and ``group_cols``. Buckets are assigned to partitions round-robin."""
    return (
        df.repartitionById(get_shuffle_partitions(df), "bucket")
        .groupBy("bucket", *group_cols)
        .applyInArrow(func, schema)
    )


def resolve_and_gather_by_tag(
    occurrences: DataFrame,
    num_buckets: int,
    resolve_fn: Callable[[pa.Table], pa.Table],
    value_cols: Sequence[str],
    gather_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``resolve_fn`` to each bucket, rebucket the results by tag, and apply ``gather_fn`` to each new bucket.

    ``resolve_fn`` must return ``tag`` and ``value_cols``, all of type long. Like the occurrences, its results
    are shuffled as one row of arrays per source and target bucket.
    """
    column_names = ["tag", *value_cols]

    def resolve_and_pack(bucket: pa.Table) -> pa.Table:
        resolved = resolve_fn(bucket)
        target_buckets = resolved["tag"].to_numpy() % num_buckets
        order = np.argsort(target_buckets, kind="stable")
        starts, sizes = find_runs(target_buckets[order])
        packed_columns = {
            name: to_list_array(resolved[name].to_numpy()[order], sizes)
            for name in column_names
        }
        return pa.table(
            {
                "bucket": pa.array(target_buckets[order[starts]], pa.int32()),
                **packed_columns,
            }
        )

    def unpack_and_gather(bucket: pa.Table) -> pa.Table:
        return gather_fn(
            pa.table({name: pc.list_flatten(bucket[name]) for name in column_names})
        )

    packed = apply_per_bucket(
        occurrences,
        resolve_and_pack,
        ", ".join(["bucket int", *(f"{name} array<long>" for name in column_names)]),
    )
    return apply_per_bucket(packed, unpack_and_gather, schema)


def to_fingerprints(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Convert hashes to fingerprints by replacing their high 32 bits with the bucket id."""
    return ((hashes >> 32) * num_buckets >> 32 << 32 | hashes & _LOW_32_MASK).view(
        np.int64
    )


def build_occurrences(
    fingerprints: np.ndarray, tags: np.ndarray
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return a batch's fingerprints as ``OCCURRENCE_SCHEMA`` columns, and a mask of those shared within the batch."""
    is_shared, is_first = _shared_and_first_masks(fingerprints, tags)
    indices = np.flatnonzero(is_first)
    # Preserve input order within each bucket so that tags stay in runs, which compress very well.
    indices = indices[
        np.sort(fingerprints[indices] & ~_LOW_32_MASK | np.arange(len(indices)))
        & _LOW_32_MASK
    ]
    low_bits = fingerprints[indices].astype(np.int32)
    is_resolved = is_shared[indices]
    starts, sizes = find_runs(fingerprints[indices] >> 32)
    resolved_counts = np.add.reduceat(is_resolved, starts, dtype=np.int64)
    columns = {
        "bucket": pa.array(fingerprints[indices[starts]] >> 32, pa.int32()),
        "marks": to_list_array(low_bits[~is_resolved], sizes - resolved_counts),
        "tags": to_list_array(tags[indices[~is_resolved]], sizes - resolved_counts),
        "shared_marks": to_list_array(low_bits[is_resolved], resolved_counts),
    }
    return columns, is_shared


def compare_occurrences(
    occurrences: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of the fingerprints and tags not resolved within their batch, with a mask of the shared ones.

    An unshared fingerprint is yielded once, even if duplicates of its text appeared in several batches.
    """
    all_hashes, all_tags, all_shared_hashes = (
        flatten_list_array(occurrences[name])[0]
        for name in ("marks", "tags", "shared_marks")
    )
    for part in range(_NUM_PARTS):
        part_indices = np.flatnonzero(all_hashes & (_NUM_PARTS - 1) == part)
        shared_hashes = all_shared_hashes[all_shared_hashes & (_NUM_PARTS - 1) == part]
        hashes = all_hashes[part_indices]
        tags = all_tags[part_indices]
        # Add each known shared hash under two sentinel tags so that any other occurrence is also flagged as shared.
        sentinel_tags = np.repeat([0, 1], len(shared_hashes))
        is_shared, is_first = _shared_and_first_masks(
            np.concatenate([hashes, shared_hashes, shared_hashes]),
            np.concatenate([tags, sentinel_tags]),
        )
        selected = np.flatnonzero((is_shared | is_first)[: len(hashes)])
        fingerprints = (
            occurrences["bucket"][0].as_py() << 32
            | hashes[selected].astype(np.int64) & _LOW_32_MASK
        )
        yield fingerprints, tags[selected], is_shared[selected]


def group_by_tag(
    fingerprints: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct tags and the list of fingerprints for each."""
    order = np.argsort(tags, kind="stable")
    starts, sizes = find_runs(tags[order])
    return tags[order[starts]], to_list_array(fingerprints[order], sizes)


def _shared_and_first_masks(
    keys: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys that occur under multiple tags, and a mask selecting one occurrence per key."""
    order = np.argsort(keys)
    starts, sizes = find_runs(keys[order])
    tags = tags[order]
    is_shared = np.empty(len(keys), bool)
    is_first = np.zeros(len(keys), bool)
    is_shared[order] = np.repeat(
        np.logical_or.reduceat(tags != np.repeat(tags[starts], sizes), starts), sizes
    )
    is_first[order[starts]] = True
    return is_shared, is_first
