"""Exact substring deduplication: use suffix arrays to remove passages that occur in earlier documents.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash of its
substrings of about half that length. Equal windows have equal anchors, and adjacent windows usually do too.

1. Bucket suffixes by anchor. A first pass shuffles only the anchors, and prunes suffixes whose anchor occurs
   in no other text.
2. Shuffle the remaining suffixes to their buckets, packing each consecutive run into one text fragment.
3. Sort each bucket independently using a difference cover. Equal windows are then adjacent in the suffix
   array, and those outside the earliest document are emitted as spans.
4. Join the spans back to their documents and remove them.

Hashes only control pruning and partitioning. Windows are compared by their bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.arrays import (
    slice_batches,
    byte_lengths,
    concat_texts,
    split_at_offsets,
    uint64_windows,
    find_sorted,
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    local_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
    to_list_array,
)
from freightlens.llm.difference_cover import SuffixSorter
from freightlens.llm.frames import MAX_HOT_KEYS, select_most_frequent
from freightlens.llm.sightings import (
    OCCURRENCE_SCHEMA,
    resolve_and_gather_by_tag,
    bucket_count,
    group_by_tag,
    compare_occurrences,
    to_fingerprints,
    apply_per_bucket,
    build_occurrences,
    tag_with_text_hash,
    find_exact_duplicates,
)
from freightlens.session import stage

_ROW_KEYS = ["doc_id", "tag"]
_SPAN_SCHEMA = "doc_id long, tag long, start int, end int"
_HASH_BATCH_SIZE = 2**15
# Number of parts each bucket is split into. A task sorts them sequentially.
_NUM_PARTS = 16


def remove_duplicate_substrings(
    documents: DataFrame,
    min_length: int = 50,
    bytes_per_bucket: int = 2**24,
    hot_anchor_texts: int = 2**12,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges, as ``start`` and exclusive
    ``end``) and the ``kept`` bytes, which may begin or end mid-character. Matches never cross document
    boundaries, may overlap, and are evaluated against the original input. Substrings repeated only within
    one document are retained.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Each input row produces
    one output row. Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Other columns are ignored.

    ``bytes_per_bucket`` and ``hot_anchor_texts`` only affect partitioning. To mitigate skew, suffixes whose
    anchor occurs in at least ``hot_anchor_texts`` texts are bucketed by the hash of their full window.
    """
    if min_length < 16:
        raise ValueError("min_length must be at least 16 bytes.")
    texts = tag_with_text_hash(documents).withColumn(
        "text", F.col("text").cast("binary")
    )
    doc_metadata = find_exact_duplicates(texts)
    layout = _AnchorLayout(min_length, bucket_count(doc_metadata, bytes_per_bucket))
    doc_metadata = doc_metadata.filter(F.col("n_bytes") >= min_length)

    shared_anchors = stage(_find_shared_anchors(texts, layout))
    anchor_counts = (
        shared_anchors.select(F.explode("anchors").alias("anchor"))
        .groupBy("anchor")
        .count()
    )
    hot_anchors = select_most_frequent(
        stage(anchor_counts.filter(F.col("count") >= hot_anchor_texts)),
        F.lit(1),
        MAX_HOT_KEYS,
    )
    canonical_docs = (
        doc_metadata.filter("doc_id = first_id")
        .select(*_ROW_KEYS)
        .distinct()
        .join(shared_anchors, "tag")
    )

    # Both left joins keep all texts and use the same join key, so Spark shuffles the texts only once.
    anchored_texts = texts.join(canonical_docs, _ROW_KEYS, "left").withColumn(
        "text", F.expr("IF(anchors IS NULL, NULL, text)")
    )
    substring_spans = _find_duplicate_spans(
        anchored_texts, layout, np.sort(hot_anchors.toArrow()["anchor"].to_numpy())
    )
    full_doc_spans = doc_metadata.filter("doc_id > first_id").selectExpr(
        *_ROW_KEYS, "0 AS start", "n_bytes AS end"
    )
    spans_by_doc = (
        substring_spans.unionByName(full_doc_spans)
        .groupBy(*_ROW_KEYS)
        .agg(F.collect_set(F.struct("start", "end")).alias("found"))
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return texts.join(spans_by_doc, _ROW_KEYS, "left").mapInArrow(_remove_spans, schema)


@dataclass(frozen=True)
class _AnchorLayout:
    min_length: int
    buckets: int

    def fragments(
        self, data: bytes, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start offset, window count and anchor of each run of windows sharing an anchor."""
        starts = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for base in range(0, len(data) - self.min_length + 1, _HASH_BATCH_SIZE):
            min_hashes = self._least_hashes(
                data[base : base + _HASH_BATCH_SIZE + self.min_length - 1]
            )
            is_run_start = run_start_mask(min_hashes)
            is_run_start[
                text_offsets[
                    (text_offsets >= base) & (text_offsets < base + len(min_hashes))
                ]
                - base
            ] = True
            starts.append(base + np.flatnonzero(is_run_start))
            hashes.append(min_hashes[is_run_start])
        starts = np.concatenate(starts)
        hashes = np.concatenate(hashes)
        text_indices = np.searchsorted(text_offsets, starts, "right") - 1
        window_counts = (
            np.minimum(
                np.append(starts[1:], len(data)),
                text_offsets[text_indices + 1] - self.min_length + 1,
            )
            - starts
        )
        in_bounds = window_counts > 0
        return (
            text_indices[in_bounds],
            starts[in_bounds],
            window_counts[in_bounds],
            to_fingerprints(mix64(hashes[in_bounds]), self.buckets),
        )

    def window_prints(self, data: bytes, starts: np.ndarray) -> np.ndarray:
        words64 = uint64_windows(data)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in [*range(0, self.min_length - 8, 8), self.min_length - 8]:
            hashes = mix64(hashes + words64[starts + offset])
        return to_fingerprints(hashes, self.buckets)

    def _least_hashes(self, data: bytes) -> np.ndarray:
        width = self.min_length // 16 * 8
        words64 = uint64_windows(data).copy()
        num_hashes = len(data) - width + 1
        hashes = np.zeros(num_hashes, np.uint64)
        for offset in range(0, width, 8):
            hashes ^= hashes >> 32
            hashes += words64[offset : offset + num_hashes]
            hashes *= 0x9E3779B97F4A7C15
        covered = 1
        hashes_per_window = self.min_length - width + 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes


def _find_shared_anchors(texts: DataFrame, layout: _AnchorLayout) -> DataFrame:
    """Return each ``tag`` with the ``anchors`` that its text shares with other texts."""

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2**22):
            text_indices, _, _, anchors = layout.fragments(*concat_texts(batch["text"]))
            tags = batch["tag"].to_numpy()[text_indices]
            occurrence_columns, is_shared = build_occurrences(anchors, tags)
            tags, anchors = group_by_tag(anchors[is_shared], tags[is_shared])
            resolved_columns = {
                "bucket": pa.array(tags % layout.buckets, pa.int32()),
                "tag": tags,
                "anchors": anchors,
            }
            output = pa.concat_tables(
                [pa.table(occurrence_columns), pa.table(resolved_columns)],
                promote_options="default",
            )
            yield from output.to_batches()

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        resolved_anchors, anchors_per_row = flatten_list_array(bucket["anchors"])
        matches = [
            (
                np.repeat(bucket["tag"].fill_null(0).to_numpy(), anchors_per_row),
                resolved_anchors,
            )
        ]
        matches += [
            (tags[is_shared], anchors[is_shared])
            for anchors, tags, is_shared in compare_occurrences(bucket)
        ]
        return pa.concat_tables(
            pa.table(list(columns), ["tag", "anchor"]) for columns in matches
        )

    def collect_distinct_anchors(matches: pa.Table) -> pa.Table:
        distinct = matches.group_by(["anchor", "tag"], use_threads=False).aggregate([])
        return pa.table(
            list(
                group_by_tag(distinct["anchor"].to_numpy(), distinct["tag"].to_numpy())
            ),
            ["tag", "anchors"],
        )

    schema = "tag long, anchors array<long>"
    # Sort so that a retried task forms the same batches, since the anchors a batch resolves locally depend on its rows.
    occurrences = (
        texts.select("tag", "text")
        .sortWithinPartitions("tag")
        .mapInArrow(emit_occurrences, f"{OCCURRENCE_SCHEMA}, {schema}")
    )
    return resolve_and_gather_by_tag(
        occurrences,
        layout.buckets,
        resolve_bucket,
        ["anchor"],
        collect_distinct_anchors,
        schema,
    )


def _find_duplicate_spans(
    anchored_texts: DataFrame, layout: _AnchorLayout, hot_anchors: np.ndarray
) -> DataFrame:
    def emit_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batch.drop_null() for batch in batches):
            yield from _partition_fragments(batch, layout, hot_anchors).to_batches()

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        resolved_spans = bucket.filter(pc.field("text").is_null()).drop_columns(
            ["text", "bucket", "part"]
        )
        new_spans = _find_bucket_duplicates(bucket.drop_null(), layout.min_length)
        return pa.concat_tables([resolved_spans, new_spans], promote_options="default")

    fragments = anchored_texts.sortWithinPartitions(_ROW_KEYS).mapInArrow(
        emit_fragments, f"{_SPAN_SCHEMA}, text binary, bucket int, part byte"
    )
    return apply_per_bucket(fragments, resolve_bucket, _SPAN_SCHEMA, "part")


def _partition_fragments(
    batch: pa.RecordBatch, layout: _AnchorLayout, hot_anchors: np.ndarray
) -> pa.Table:
    """Assign fragments with shared anchors to buckets.

    Fragments that also occur in an earlier document of the same batch are emitted directly as spans.
    """
    data, text_offsets = concat_texts(batch["text"])
    text_indices, starts, window_counts, anchors = layout.fragments(data, text_offsets)
    is_hot = find_sorted(hot_anchors, anchors) >= 0
    keep_unsplit = ~is_hot & (
        find_sorted(np.sort(flatten_list_array(batch["anchors"])[0]), anchors) >= 0
    )

    hot_window_starts = concat_ranges(starts[is_hot], window_counts[is_hot])
    text_indices = np.append(
        text_indices[keep_unsplit],
        np.repeat(text_indices[is_hot], window_counts[is_hot]),
    )
    fingerprints = np.append(
        anchors[keep_unsplit], layout.window_prints(data, hot_window_starts)
    )
    lengths = (
        np.append(window_counts[keep_unsplit], np.ones_like(hot_window_starts))
        + layout.min_length
        - 1
    )
    starts = np.append(starts[keep_unsplit], hot_window_starts)
    content = [
        data[start : start + length]
        for start, length in zip(starts.tolist(), lengths.tolist(), strict=True)
    ]
    content = pa.array(content, pa.binary())

    doc_ids = batch["doc_id"].to_numpy()[text_indices]
    codes = content.dictionary_encode().indices.to_numpy()
    is_duplicate = doc_ids > _min_per_code(codes, doc_ids)[codes]
    spans = _build_span_table(
        doc_ids,
        batch["tag"].to_numpy()[text_indices],
        starts - text_offsets[text_indices],
        lengths,
    )
    unresolved = spans.append_column("text", content).append_column(
        "bucket", pa.array(fingerprints >> 32, pa.int32())
    )
    unresolved = unresolved.append_column(
        "part", pa.array(fingerprints % _NUM_PARTS, pa.int8())
    )
    resolved = _merge_spans(spans.filter(is_duplicate))
    resolved = resolved.append_column(
        "bucket", pa.array(resolved["tag"].to_numpy() % layout.buckets, pa.int32())
    )
    return pa.concat_tables(
        [unresolved.filter(~is_duplicate), resolved], promote_options="default"
    )


def _find_bucket_duplicates(fragments: pa.Table, min_length: int) -> pa.Table:
    """Return the spans of a bucket's windows that also occur in an earlier document."""
    doc_ids, tags, starts, ends = (
        fragments[name].to_numpy() for name in ("doc_id", "tag", "start", "end")
    )
    encoded = fragments["text"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = _min_per_code(codes, doc_ids)

    data, fragment_offsets = concat_texts(encoded.dictionary)
    window_counts = np.diff(fragment_offsets) - min_length + 1
    sorter = SuffixSorter(data)
    seen_earlier = np.zeros(len(data), bool)
    code_by_offset = np.repeat(
        np.arange(len(window_counts), dtype=np.int32), np.diff(fragment_offsets)
    )
    for suffixes in sorter.buckets(concat_ranges(fragment_offsets[:-1], window_counts)):
        is_group_start = np.ones(len(suffixes), bool)
        is_group_start[1:] = ~sorter.same_prefix(
            suffixes[:-1], suffixes[1:], min_length
        )
        group_ids = np.cumsum(is_group_start)
        suffix_doc_ids = min_doc_ids[code_by_offset[suffixes]]
        seen_earlier[suffixes] = (
            suffix_doc_ids > _min_per_code(group_ids, suffix_doc_ids)[group_ids]
        )

    is_duplicate_fragment = doc_ids > min_doc_ids[codes]
    first_rows = np.flatnonzero(~is_duplicate_fragment)
    rows = first_rows[parent_indices(window_counts[codes[first_rows]])]
    window_offsets = local_indices(window_counts[codes[first_rows]])
    is_duplicate_window = seen_earlier[fragment_offsets[codes[rows]] + window_offsets]
    rows = rows[is_duplicate_window]
    window_offsets = window_offsets[is_duplicate_window]
    window_spans = _build_span_table(
        doc_ids[rows], tags[rows], starts[rows] + window_offsets, min_length
    )
    fragment_spans = _build_span_table(doc_ids, tags, starts, ends - starts).filter(
        is_duplicate_fragment
    )
    return _merge_spans(pa.concat_tables([window_spans, fragment_spans]))


def _min_per_code(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(codes.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, codes, values)
    return min_values


def _build_span_table(
    doc_ids: np.ndarray, tags: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Table:
    ends = starts + lengths
    return pa.table(
        {
            "doc_id": doc_ids,
            "tag": tags,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _merge_spans(spans: pa.Table) -> pa.Table:
    spans = spans.sort_by([(name, "ascending") for name in _ROW_KEYS])
    doc_ids, tags, starts, ends = (column.to_numpy() for column in spans.columns)
    first_rows, sizes = find_runs(doc_ids, tags)
    group_ids, starts, ends = _merge_intervals(parent_indices(sizes), starts, ends)
    return _build_span_table(
        doc_ids[first_rows[group_ids]],
        tags[first_rows[group_ids]],
        starts,
        ends - starts,
    )


def _merge_intervals(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each group. The result is sorted by group id and start."""
    starts = np.sort(group_ids << 32 | starts)
    ends = np.sort(group_ids << 32 | ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return (
        starts[is_gap[:-1]] >> 32,
        starts[is_gap[:-1]] % 2**32,
        ends[is_gap[1:]] % 2**32,
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, text_offsets = concat_texts(batch["text"])
        raw_spans, raw_span_counts = (
            batch["found"].flatten(),
            batch["found"].value_lengths().fill_null(0).to_numpy(),
        )
        text_indices, starts, ends = _merge_intervals(
            parent_indices(raw_span_counts),
            *(field.to_numpy() for field in raw_spans.flatten()),
        )
        spans_per_text = np.bincount(text_indices, minlength=len(batch))
        retained_bytes = np.delete(
            np.frombuffer(data, np.uint8),
            concat_ranges(text_offsets[text_indices] + starts, ends - starts),
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": byte_lengths(batch["text"]),
            "spans": to_list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                spans_per_text,
            ),
            "kept": split_at_offsets(
                retained_bytes,
                text_offsets
                - lengths_to_offsets(ends - starts)[lengths_to_offsets(spans_per_text)],
            ),
        }
        yield pa.record_batch(columns)
