"""Range partitioning for wide rows, with reduced shuffle size.

Spark shuffles row by row, which compresses poorly. Here the rows that a task sends to one range are serialised as
a small Parquet file, in which codes, flags and similar timestamps compress much better.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_PER_RANGE = 2**19
_PACK_BATCH_BYTES = 2**26
_KEYS_SAMPLED_PER_RANGE = 200
# With more ranges, each Parquet payload would hold too few rows to offset its metadata overhead.
_MAX_PACKED_RANGES = 2**11


def repartition_packed(df: DataFrame, major_col: str, minor_col: str) -> DataFrame:
    """Repartition like ``repartitionByRange`` on two long columns. Supports numeric, boolean and string data."""
    row_count = df.count()
    num_ranges = max(
        math.ceil(row_count / _ROWS_PER_RANGE),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if num_ranges > _MAX_PACKED_RANGES:
        return df.repartitionByRange(num_ranges, major_col, minor_col)
    bounds = _sample_range_bounds(
        df.select(major_col, minor_col), row_count, num_ranges
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            range_ids = _find_range_indices(
                *_extract_keys(table.select([major_col, minor_col])), *bounds
            )
            order = np.argsort(range_ids, kind="stable")
            for row_indices in np.split(
                order, np.flatnonzero(np.diff(range_ids[order])) + 1
            ):
                range_id = pa.array(range_ids[row_indices[:1]], pa.int32())
                yield pa.record_batch(
                    {
                        "range": range_id,
                        "parcel": [_serialise_table(table.take(row_indices))],
                    }
                )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (payload for batch in batches for payload in batch["parcel"]):
            yield from pq.ParquetFile(
                pa.BufferReader(payload.as_buffer())
            ).iter_batches(10_000, use_threads=False)

    packed = df.mapInArrow(pack, "range int, parcel binary")
    return packed.repartitionById(num_ranges, "range").mapInArrow(unpack, df.schema)


def _sample_range_bounds(
    keys: DataFrame, row_count: int, num_ranges: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the sorted lower bounds of all ranges but the first. They affect only partition balance, not correctness."""
    sample_modulus = max(row_count // (num_ranges * _KEYS_SAMPLED_PER_RANGE), 1)
    major, minor = _extract_keys(
        keys.filter(F.xxhash64(*keys.columns) % sample_modulus == 0)
        .distinct()
        .toArrow()
    )
    order = np.lexsort([minor, major])
    bound_indices = (
        order[np.arange(1, num_ranges) * len(order) // num_ranges]
        if len(order)
        else order
    )
    return major[bound_indices], minor[bound_indices]


def _extract_keys(table: pa.Table) -> list[np.ndarray]:
    return [column.fill_null(-(2**63)).to_numpy() for column in table.columns]


def _find_range_indices(
    major: np.ndarray,
    minor: np.ndarray,
    major_bounds: np.ndarray,
    minor_bounds: np.ndarray,
) -> np.ndarray:
    """Return each key's range index: the number of sorted bounds less than or equal to the key."""

    def rank(major_keys: np.ndarray, minor_keys: np.ndarray) -> np.ndarray:
        major_rank = np.searchsorted(
            major_bounds, major_keys, "left"
        ) + np.searchsorted(major_bounds, major_keys, "right")
        return major_rank * (len(minor_bounds) + 1) + np.searchsorted(
            np.sort(minor_bounds), minor_keys, "right"
        )

    return np.searchsorted(
        rank(major_bounds, minor_bounds), rank(major, minor), "right"
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer = [*buffer, batch]
        buffered_bytes = buffered_bytes + batch.nbytes
        if buffered_bytes >= _PACK_BATCH_BYTES:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield table
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _serialise_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        table, sink, compression="zstd", write_statistics=False, store_schema=False
    )
    return sink.getvalue().to_pybytes()
