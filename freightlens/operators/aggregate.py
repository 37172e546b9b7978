"""Grouped aggregation of measures, either directly or through additive partial aggregates.

Aggregations combine rows map-side, so even a skewed group containing most of the table shuffles
only one row per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.columns import alias_columns
from freightlens.functions.measures import Measure

type Measures = Mapping[str, Measure]


def summarise(
    rows: DataFrame, keys: Sequence[str | Column], /, **outputs: Measure | Column
) -> DataFrame:
    """Aggregate to one row per key combination. Each output is a measure or any aggregate column."""
    columns = {
        name: output.aggregate if isinstance(output, Measure) else output
        for name, output in outputs.items()
    }
    return rows.groupBy(*keys).agg(*alias_columns(columns))


def partial_aggregates(measures: Measures) -> dict[str, Column]:
    """Return expressions for the measures' additive partial aggregates, named ``<measure>__<part>``."""
    if non_additive := [
        name for name, measure in measures.items() if not measure.additive
    ]:
        raise ValueError(
            f"These measures cannot be added up across groups: {', '.join(non_additive)}."
        )
    return {
        f"{name}__{part}": column
        for name, measure in measures.items()
        for part, column in measure.parts.items()
    }


def merge_partials(measures: Measures) -> dict[str, Column]:
    """Return expressions that sum partial aggregates to a coarser grain or a longer period."""
    return {part: F.sum(part) for part in partial_aggregates(measures)}


def finalise_measures(measures: Measures) -> dict[str, Column]:
    """Return expressions that compute the final measures from a row of partial aggregates."""
    return {
        name: measure.formula(
            **{part: F.col(f"{name}__{part}") for part in measure.parts}
        )
        for name, measure in measures.items()
    }


def roll_up(
    partials: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    **extra_aggregates: Column,
) -> DataFrame:
    """Roll up partial aggregates into final measures per key combination, along with any extra aggregates."""
    totals = summarise(partials, keys, **merge_partials(measures), **extra_aggregates)
    return totals.select(
        *keys, *alias_columns(finalise_measures(measures)), *extra_aggregates
    )


def unpivot_columns(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot numeric columns to one row each, cast to double. Rows with null values are retained."""
    double_columns = [F.col(column).cast("double").alias(column) for column in columns]
    return rows.unpivot(list(keys), double_columns, name_col, value_col)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    combined_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df
