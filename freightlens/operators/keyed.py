"""Deduplication, inserts and upserts by key. All key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.aggregate import summarise
from freightlens.operators.ranking import Order, get_top_n_per_group


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Each task drops its local duplicates before the shuffle."""
    return get_top_n_per_group(df, keys, 1, order_by, name="_position").drop(
        "_position"
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``."""
    return _filter_by_key(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other``."""
    return _filter_by_key(df, other, keys, "left_anti")


def _filter_by_key(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_key = F.struct(*keys)
    return df.join(other.select(join_key.alias("_key")), join_key == F.col("_key"), how)


def rows_to_insert(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing`` (insert-or-ignore). Expects one incoming row per key.

    The existing rows are first filtered to the incoming keys. If those are few enough to broadcast,
    the existing table is only scanned, never shuffled. ``incoming`` is read twice, so stage it first.
    """
    return anti_join(incoming, semi_join(existing, incoming, keys), keys)


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str] = (),
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Merge ``incoming`` into ``existing`` by key (insert-or-replace) and return the result.

    An incoming row overwrites the existing one entirely, nulls included, except for the columns in
    ``preserve``. If several incoming rows share a key, the one with the greatest ``newest_by`` is used.
    Both sides share one shuffle, and duplicates are partially aggregated before it.
    """
    update_cols = [
        column for column in existing.columns if column not in (*keys, *preserve)
    ]
    combined = existing.withColumn("_incoming", F.lit(False)).unionByName(
        incoming.select(*existing.columns, F.lit(True).alias("_incoming"))
    )
    merged = summarise(
        combined,
        keys,
        _winner=F.max_by(F.struct(*update_cols), F.struct("_incoming", *newest_by)),
        **{column: F.min_by(column, "_incoming") for column in preserve},
    )
    return merged.select(
        *(
            f"_winner.{column}" if column in update_cols else column
            for column in existing.columns
        )
    )
