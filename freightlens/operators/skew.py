"""Group aggregates added to every row, with salting to handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.operators.aggregate import summarise

# An aggregate function that can merge its own partial results (min, max or sum), and its input column.
type Figure = tuple[Callable[[Column], Column], Column]


def with_salted_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **figures: Figure
) -> DataFrame:
    """Add aggregates like a window over ``keys`` would, but with every group salted across many tasks.

    Each aggregate is computed per group and salt, merged across salts, and joined back on group and
    salt. The salt is a hash of ``salt_by``, so it is stable across task retries. That column should
    vary within a group. Keys must not be null.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), num_salts))
    per_salt = summarise(
        salted,
        [*keys, "_salt"],
        **{name: agg_fn(value) for name, (agg_fn, value) in figures.items()},
    )
    group_window = Window.partitionBy(*keys)
    per_group = per_salt.withColumns(
        {
            name: agg_fn(F.col(name)).over(group_window)
            for name, (agg_fn, _) in figures.items()
        }
    )
    return salted.join(per_group, [*keys, "_salt"]).select(*rows.columns, *figures)
