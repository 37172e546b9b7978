"""Ranks and running totals that avoid sorting all rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from freightlens.functions.columns import alias_columns
from freightlens.operators.aggregate import summarise
from freightlens.session import checkpoint_to_shared_dir

type Order = Sequence[str | Column]

# Target limit on the number of candidate rows in the final merge of a top-N query.
_MAX_TOP_CANDIDATES = 10_000_000


def running_totals(
    df: DataFrame, groups: Sequence[str], order_by: Order, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_so_far`` (the group's running total, including this row) and ``<column>_in_all`` (the group total).

    A plain window would sort each group in a single task. Here the rows are split into range
    partitions of similar size, each partition is summed locally, and groups that span partitions are
    then offset by their totals in the other partitions. ``order_by`` must break all ties within a
    group, and ``value_cols`` must hold non-null counts.
    """
    # Range boundaries are sampled, so checkpoint to ensure that a retried task sees the same partitions.
    partitioned = checkpoint_to_shared_dir(
        df.repartitionByRange(*groups, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    totals = _window_sums(
        Window.partitionBy("_slice", *groups).orderBy(*order_by), value_cols
    )
    num_partitions = partitioned.rdd.getNumPartitions()
    if num_partitions <= 1:
        return partitioned.withColumns(totals).drop("_slice")

    # Only a partition's first and last groups can extend beyond it, so this broadcasts at most two rows per partition.
    offsets = F.broadcast(_get_cross_partition_totals(partitioned, groups, value_cols))
    adjusted_totals = {
        total: F.col(total) + F.coalesce(f"_elsewhere.{total}", F.lit(0))
        for total in totals
    }
    return (
        partitioned.repartitionById(num_partitions, "_slice")
        .withColumns(totals)
        .join(offsets, F.struct("_slice", *groups) == F.col("_piece"), "left")
        .select(*df.columns, *alias_columns(adjusted_totals))
    )


def _window_sums(window: WindowSpec, value_cols: Sequence[str]) -> dict[str, Column]:
    frame_ends = {"so_far": Window.currentRow, "in_all": Window.unboundedFollowing}
    return {
        f"{column}_{suffix}": F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for column in value_cols
        for suffix, frame_end in frame_ends.items()
    }


def _get_cross_partition_totals(
    partitioned: DataFrame, groups: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """For each partition of a multi-partition group, return the group's totals in earlier and in all other partitions."""
    subtotals = summarise(
        partitioned,
        ["_slice", *groups],
        **{column: F.sum(column) for column in value_cols},
    )
    group_window = Window.partitionBy(*groups)
    offsets = {
        name: total - F.col(column)
        for column in value_cols
        for name, total in _window_sums(
            group_window.orderBy("_slice"), [column]
        ).items()
    }
    return subtotals.select(
        F.struct("_slice", *groups).alias("_piece"),
        F.struct(*alias_columns(offsets)).alias("_elsewhere"),
        F.count("*").over(group_window).alias("_pieces"),
    ).filter("_pieces > 1")


def with_row_numbers(
    df: DataFrame,
    order_by: Order,
    groups: Sequence[str] = (),
    name: str = "place",
    kind: str = "int",
) -> DataFrame:
    """Number the rows of each group from 1 without gaps. ``order_by`` must break all ties."""
    numbered = running_totals(
        df.withColumn("_row", F.lit(1)), groups, order_by, ["_row"]
    )
    return numbered.select(*df.columns, F.col("_row_so_far").cast(kind).alias(name))


def with_lag_and_lead(
    df: DataFrame,
    groups: Sequence[str],
    row_number_col: str,
    column: str,
    block: int = 4096,
) -> DataFrame:
    """Add ``previous`` and ``following``: the lag and lead of ``column`` in each group, or null at the group's ends.

    ``row_number_col`` must number each group's rows from 1 without gaps. A group is distributed across tasks in
    blocks of consecutive rows, and each block also gets a copy of the adjacent row on either side.
    """

    def get_block_id(offset: int) -> Column:
        return F.floor((F.col(row_number_col) + offset) / block)

    window = Window.partitionBy(*groups, "_block").orderBy(row_number_col)
    return (
        df.withColumn(
            "_block", F.explode(F.sequence(get_block_id(-1), get_block_id(1)))
        )
        .withColumns(
            {
                "previous": F.lag(column).over(window),
                "following": F.lead(column).over(window),
            }
        )
        .filter(F.col("_block") == get_block_id(0))
        .drop("_block")
    )


def get_top_n(df: DataFrame, n: int, order_by: Order) -> DataFrame:
    """Return the first ``n`` rows according to ``order_by``, with their row number in ``place``.

    Each task keeps only its local top rows. Coalescing partitions first bounds the number of
    candidates in the final merge, however many files the input has.
    """
    num_partitions = max(
        _MAX_TOP_CANDIDATES // max(n, 1),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    top_rows = df.coalesce(num_partitions).orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def get_top_n_per_group(
    df: DataFrame, groups: Sequence[str], n: int, order_by: Order, name: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows of every group, numbered from 1.

    Spark also applies a row number limit of up to 1,000 before the shuffle, so a skewed group
    sends only ``n`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= n)
