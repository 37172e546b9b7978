"""Count each text's exclusive hashes (those found in no other text), shuffling about six bytes per hash.

Hashes are partitioned into the buckets defined in ``sightings``. With hundreds of buckets, a text contributes about
one hash to each, so identifying the text by its tag would cost more than the hash itself. Instead, each row stores
its batch id once and identifies texts by their position in the batch, delta-encoded at about one byte each.
Responses use the same encoding.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightlens.llm.arrays import (
    slice_batches,
    byte_lengths,
    concat_texts,
    split_at_offsets,
    find_sorted,
    flatten_list_array,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    slice_by_weight,
)
from freightlens.llm.pigeonhole import TokenSets
from freightlens.llm.sightings import (
    to_fingerprints,
    apply_per_bucket,
    build_occurrences,
)

# Each row holds either the text positions (``places``) for a list of hashes, or one text's ``tag``, ``place`` and hash count.
_RESPONSE_SCHEMA = (
    "bucket int, batch long, places binary, tag long, place long, n_hashes long"
)
_REPORT_SCHEMA = f"marks array<int>, shared_marks array<int>, {_RESPONSE_SCHEMA}"
# Continuation byte: advances the position by this amount without emitting a value.
_DELTA_CONTINUATION = 255
_FINGERPRINT_BATCH_SIZE = 2**17


def count_exclusive_hashes(
    texts: DataFrame, hash_fn: Callable[[pa.Array], TokenSets], num_buckets: int
) -> DataFrame:
    """Return each text's ``tag``, ``n_hashes`` and ``n_own``, a lower bound on its number of exclusive hashes.

    Deduplicate the input first: duplicates in different batches produce one row per batch and count as distinct texts.
    """

    def build_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tags, unique_indices = np.unique(batch["tag"].to_numpy(), return_index=True)
            yield from _build_hash_report(
                tags, hash_fn(batch["text"].take(unique_indices)), num_buckets
            ).to_batches()

    reports = texts.select("tag", "text").mapInArrow(build_reports, _REPORT_SCHEMA)
    responses = apply_per_bucket(
        reports, lambda bucket: _resolve_bucket(bucket, num_buckets), _RESPONSE_SCHEMA
    )
    return apply_per_bucket(
        responses, _sum_exclusive_counts, "tag long, n_hashes long, n_own long", "batch"
    )


def _build_hash_report(tags: np.ndarray, sets: TokenSets, num_buckets: int) -> pa.Table:
    batch_id = int.from_bytes(
        hashlib.blake2b(tags.tobytes(), digest_size=8).digest(), signed=True
    )
    occurrences, _ = build_occurrences(
        to_fingerprints(sets.tokens.view(np.uint64), num_buckets),
        parent_indices(sets.sizes),
    )
    hash_cols = {
        name: occurrences[name] for name in ("marks", "shared_marks", "bucket")
    }
    hash_cols |= {
        "batch": np.full(len(occurrences["bucket"]), batch_id),
        "places": _delta_encode(*flatten_list_array(occurrences["tags"])),
    }
    # Partition text rows by tag, so a task retry with different batch boundaries may undercount but cannot drop a text.
    text_cols = {
        "bucket": pa.array(tags % num_buckets, pa.int32()),
        "batch": np.full(len(tags), batch_id),
    }
    text_cols |= {"tag": tags, "place": np.arange(len(tags)), "n_hashes": sets.sizes}
    return pa.concat_tables(
        [pa.table(hash_cols), pa.table(text_cols)], promote_options="default"
    )


def _resolve_bucket(reports: pa.Table, num_buckets: int) -> pa.Table:
    """Re-key a bucket's rows by source batch, keeping only the text positions of fingerprints that occur once."""
    all_fingerprints = np.sort(flatten_list_array(reports["marks"])[0])
    shared = np.sort(
        np.append(
            all_fingerprints[~run_start_mask(all_fingerprints)],
            flatten_list_array(reports["shared_marks"])[0],
        )
    )
    shared = shared[run_start_mask(shared)]
    exclusive_positions = []
    for row_slice in slice_by_weight(
        byte_lengths(reports["places"]), _FINGERPRINT_BATCH_SIZE
    ):
        fingerprints, sizes = flatten_list_array(reports["marks"][row_slice])
        is_exclusive = find_sorted(shared, fingerprints) < 0
        exclusive_counts = np.diff(
            lengths_to_offsets(is_exclusive)[lengths_to_offsets(sizes)]
        )
        exclusive_positions.append(
            _delta_encode(
                _delta_decode(reports["places"][row_slice])[is_exclusive],
                exclusive_counts,
            )
        )
    target_buckets = pa.array(reports["batch"].to_numpy() % num_buckets, pa.int32())
    text_cols = {name: reports[name] for name in ("tag", "place", "n_hashes")}
    return pa.table(
        {
            "bucket": target_buckets,
            "batch": reports["batch"],
            "places": pa.chunked_array(exclusive_positions),
            **text_cols,
        }
    )


def _sum_exclusive_counts(answers: pa.Table) -> pa.Table:
    texts = answers.select(["tag", "n_hashes", "place"]).drop_null()
    positions = texts["place"].to_numpy()
    exclusive_counts = np.bincount(
        _delta_decode(answers["places"]), minlength=positions.max(initial=0) + 1
    )
    return texts.drop_columns("place").append_column(
        "n_own", pa.array(exclusive_counts[positions])
    )


def _delta_encode(positions: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Delta-encode concatenated lists of ascending positions, restarting from 0 for each list."""
    deltas = np.diff(positions, prepend=0)
    list_starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    deltas[list_starts] = positions[list_starts]
    continuation_counts = deltas // _DELTA_CONTINUATION
    byte_offsets = lengths_to_offsets(continuation_counts + 1)
    data = np.full(byte_offsets[-1], _DELTA_CONTINUATION, np.uint8)
    data[byte_offsets[1:] - 1] = deltas - continuation_counts * _DELTA_CONTINUATION
    return split_at_offsets(data, byte_offsets[lengths_to_offsets(sizes)])


def _delta_decode(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data, offsets = concat_texts(encoded.fill_null(b""))
    deltas = np.frombuffer(data, np.uint8)
    prefix_sums = lengths_to_offsets(deltas)
    return (prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)))[
        deltas != _DELTA_CONTINUATION
    ]
