"""Shared definitions of the business measures.

A measure consists of additive partial aggregates (counts and sums) and a formula over them. Unlike final
rates and means, partial aggregates can be merged exactly across groups, loads and micro-batches. Marts,
streams, the cube and the question answerer all share these definitions.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlens.functions.bookings import DEFECT_FLAGS
from freightlens.functions.exact import FixedPointAmount, rounded_ratio


@dataclass(frozen=True)
class Measure(ABC):
    """An aggregate over ``of``, a column name or a short SQL predicate. Null values are ignored."""

    of: str
    places: int | None = None

    additive = True

    def rounded(self, places: int) -> Self:
        """Return a copy of this measure that rounds its exact result half away from zero."""
        return replace(self, places=places)

    @cached_property
    def parts(self) -> dict[str, Column]:
        """The partial aggregate expressions, keyed by name."""
        return self._parts_of(F.expr(self.of))

    @cached_property
    def aggregate(self) -> Column:
        """The measure as a single aggregate expression."""
        return self.formula(**self.parts)

    @abstractmethod
    def _parts_of(self, value: Column) -> dict[str, Column]:
        """Return the partial aggregates that ``formula`` requires."""

    @abstractmethod
    def formula(self, **parts: Column) -> Column:
        """Compute the final value from the partial aggregate columns."""


class Count(Measure):
    """The number of rows matching a condition."""

    def _parts_of(self, value: Column) -> dict[str, Column]:
        return {"hits": F.count(F.when(value, 1))}

    def formula(self, hits: Column) -> Column:
        return F.coalesce(hits, F.lit(0))


class Share(Measure):
    """The fraction of rows matching a condition, excluding rows where it is null."""

    def _parts_of(self, value: Column) -> dict[str, Column]:
        return {"hits": F.count(F.when(value, 1)), "known": F.count(value)}

    def formula(self, hits: Column, known: Column) -> Column:
        return (
            F.try_divide(hits, known)
            if self.places is None
            else rounded_ratio(hits, known, self.places)
        )


class Total(Measure):
    """The decimal-exact sum of a numeric column."""

    def _parts_of(self, value: Column) -> dict[str, Column]:
        return {
            name: F.sum(part)
            for name, part in FixedPointAmount.of(value)._asdict().items()
        }

    def formula(self, **amount_parts: Column) -> Column:
        return FixedPointAmount(**amount_parts).total(self.places)


class Mean(Total):
    """The decimal-exact mean of a numeric column."""

    def _parts_of(self, value: Column) -> dict[str, Column]:
        return {**super()._parts_of(value), "known": F.count(value)}

    def formula(self, known: Column, **amount_parts: Column) -> Column:
        return FixedPointAmount(**amount_parts).per(known, self.places)


class DistinctCount(Measure):
    """The exact distinct count. It is non-additive and must be recomputed at every grain."""

    additive = False

    def _parts_of(self, value: Column) -> dict[str, Column]:
        return {"values": F.count_distinct(value)}

    def formula(self, values: Column) -> Column:
        return values


class RowsPerValue(DistinctCount):
    """The mean row count per distinct value."""

    def _parts_of(self, value: Column) -> dict[str, Column]:
        return {**super()._parts_of(value), "known": F.count(value)}

    def formula(self, values: Column, known: Column) -> Column:
        return F.try_divide(known, values)


BOOKINGS = Count("true")
DAILY_BOOKINGS = RowsPerValue("booking_date")
FAILURES = Count("NOT first_time_right")
CUSTOMERS = DistinctCount("customer_id")

FTR_RATE = Share("first_time_right")
AUTOMATION_SHARE = Share("is_electronic")
AMENDMENT_RATE = Share("amendment_count > 0")
CANCEL_RATE = Share("cancelled")
NO_SHOW_RATE = Share("no_show")
DEFECT_RATES = {f"rate_{flag}": Share(flag) for flag in DEFECT_FLAGS}

WEIGHT = Total("weight_kg")
CUBIC_VOLUME = Total("volume_m3")

LEAD_TIME = Mean("lead_time_days")
UTILIZATION = Mean("capacity_utilization")
DEFECTS_PER_BOOKING = Mean("defect_count")
