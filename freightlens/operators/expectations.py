"""Named data-quality rules that either drop failing rows or only count them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.columns import (
    all_matching_labels,
    all_of,
    any_of,
    explode_records,
)
from freightlens.operators.aggregate import summarise

# Maps each count column to the condition result that it counts.
OUTCOMES = {"passed_rows": True, "failed_rows": False, "unknown_rows": None}


@dataclass(frozen=True)
class Expectation:
    """A SQL condition that rows should meet. A ``drop`` rule keeps only the rows where it evaluates to true."""

    name: str
    condition: str
    policy: Literal["drop", "warn"]

    @property
    def holds(self) -> Column:
        """The condition's result: true, false, or null if a null operand leaves it unknown."""
        return F.expr(self.condition)

    @property
    def broken(self) -> Column:
        """Whether the condition evaluates to false. A null result is not a violation."""
        return self.holds.eqNullSafe(False)


type Rules = Sequence[Expectation]


def passes_drop_rules(rules: Rules) -> Column:
    """Return a predicate that is true for rows that pass every ``drop`` rule."""
    return all_of(rule.holds for rule in rules if rule.policy == "drop")


def outcome_counts(rules: Rules) -> dict[str, Column]:
    """Build aggregates named ``<rule>__<outcome>`` that count each rule's passed, failed and unknown rows."""
    return {
        f"{rule.name}__{outcome}": F.count(F.when(rule.holds.eqNullSafe(result), 1))
        for rule in rules
        for outcome, result in OUTCOMES.items()
    }


def counts_by_rule(counts: DataFrame, rules: Rules) -> DataFrame:
    """Unpivot a single row of outcome counts into one row per rule."""
    records = (
        {"rule": F.lit(rule.name), "policy": F.lit(rule.policy)}
        | {outcome: F.col(f"{rule.name}__{outcome}") for outcome in OUTCOMES}
        for rule in rules
    )
    return counts.select(explode_records(records))


def report(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row of outcome counts per rule, computed in a single pass."""
    return counts_by_rule(summarise(df, [], **outcome_counts(rules)), rules)


def violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate a rule, with ``failed_rules`` and the ``action`` taken on them."""
    failures = {rule.name: rule.broken for rule in rules}
    return df.filter(any_of(failures.values())).withColumns(
        {
            "failed_rules": all_matching_labels(failures),
            "action": F.when(passes_drop_rules(rules), "kept").otherwise("dropped"),
        }
    )
