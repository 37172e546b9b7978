"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 2**26
# Row limit for hot key lists, which hold a few numbers per row. Truncating them never affects results.
MAX_HOT_KEYS = 2**20

_BYTES_PER_HASHED_ROW = 96
_VALUES_PER_PIECE = 2**14
_PIECES_ADDED_AT_ONCE = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_text(text: str | Column = "text") -> Column:
    """Sanitize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return documents.select(F.col("doc_id").cast("long"), whole_text().alias("text"))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a materialized table if its estimated size is small enough to avoid a shuffle join."""
    (size_bytes,) = rows.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + _BYTES_PER_HASHED_ROW)
    ).first()
    return F.broadcast(rows) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else rows


def null_safe_join(
    rows: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on columns of the same name using null-safe equality."""
    right_df = right_df.withColumnsRenamed({key: f"_other_{key}" for key in join_keys})
    conditions = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in join_keys]
    return rows.join(right_df, conditions, how).drop(
        *(f"_other_{key}" for key in join_keys)
    )


def select_most_frequent(counts: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Return the rows with the highest ``count`` whose total weight does not exceed ``limit``.

    The cutoff comes from a histogram of at most 256 bins, which avoids sorting or collecting the table.
    """
    bin_col = F.floor(4 * F.log2("count"))
    total_weight = 0
    for bin_id, bin_weight in sorted(
        counts.groupBy(bin_col).agg(F.sum(weight)).collect(), reverse=True
    ):
        total_weight += bin_weight
        if total_weight > limit:
            return counts.filter(bin_col > bin_id)
    return counts


def tree_sum_partitions(
    rows: DataFrame,
    partial_sum: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the per-partition vectors returned by ``partial_sum`` using a chunked tree aggregation."""

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partial_sum(batches).astype(np.float32).ravel()
        for start in range(0, size, _VALUES_PER_PIECE):
            yield pa.record_batch(
                {
                    "start": [start],
                    "piece": [vector[start : start + _VALUES_PER_PIECE].tobytes()],
                }
            )

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        total = np.sum(
            [np.frombuffer(chunk, np.float32) for chunk in chunks["piece"].to_pylist()],
            0,
            np.float64,
        )
        return chunks[:1].set_column(1, "piece", [[total.astype(np.float32).tobytes()]])

    sums = rows.mapInArrow(emit_chunks, "start long, piece binary").withColumn(
        "group", F.spark_partition_id()
    )
    num_groups = rows.rdd.getNumPartitions()
    while num_groups > 1:
        num_groups = ceil(num_groups / _PIECES_ADDED_AT_ONCE)
        regrouped = sums.withColumn("group", F.col("group") % num_groups).groupBy(
            "start", "group"
        )
        sums = regrouped.applyInArrow(sum_chunks, "start long, piece binary, group int")
    total = np.zeros(size)
    for start, chunk, _ in sums.collect():
        total[start : start + _VALUES_PER_PIECE] += np.frombuffer(chunk, np.float32)
    return total
