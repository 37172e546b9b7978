"""Decimal-exact arithmetic on doubles.

Amounts arrive as doubles but represent their printed decimal values. Rounding a floating-point sum
or quotient gives a last digit that depends on row order and is wrong on ties. Casting every value to
a decimal fixes that at three times the cost, so these helpers keep the per-row work in primitive
types and fall back to decimals only where it affects the result.
"""

from decimal import Decimal
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

_MILLION = 1_000_000

# Above this magnitude, a double has too little fractional precision to round.
_MAX_QUOTIENT = 1e11

# A conservative bound on the relative error of a few floating-point operations.
_FLOAT_TOLERANCE = 1e-14


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers or decimals, rounding half away from zero. Return null on division by zero.

    Decimal division rounds implicitly, which would cause double rounding. Truncating the quotient at
    one extra decimal place cannot move it across a tie, so the result is rounded only once.
    """
    scale = 10 ** (places + 1)
    truncated = _integer_divide(
        numerator, F.when(denominator != 0, denominator) * (1 / Decimal(scale))
    )
    return F.round(truncated, -1) / scale


def rounded_quotient(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two doubles, rounding as in exact decimal arithmetic. The denominator must not be 0."""
    quotient = numerator / denominator
    scaled = quotient * 10**places
    far_from_tie = (
        0.5 - F.abs(scaled - F.rint(scaled)) > F.abs(scaled) * _FLOAT_TOLERANCE
    )
    # Adding zero normalises -0.0 to 0.0.
    float_result = F.rint(scaled) / 10**places + 0.0
    decimal_result = rounded_ratio(
        _as_decimal(numerator), _as_decimal(denominator), places
    )
    return (
        F.when(F.abs(quotient) >= _MAX_QUOTIENT, quotient)
        .when(far_from_tie, float_result)
        .otherwise(F.coalesce(decimal_result, float_result))
    )


def exceeds_tolerance(
    left: Column, right: Column, tolerance: float, right_divisor: int = 1
) -> Column:
    """Return whether ``left`` differs from ``right / right_divisor`` by more than ``tolerance``."""
    abs_diff = F.abs(left - right / right_divisor)
    near_threshold = F.abs(abs_diff / tolerance - 1) < 0.01
    decimal_result = (
        F.abs(_as_decimal(left) * right_divisor - _as_decimal(right))
        > Decimal(str(tolerance)) * right_divisor
    )
    return F.coalesce(F.when(near_threshold, decimal_result), abs_diff > tolerance)


def floor_step_index(value: Column, steps: int) -> Column:
    """Return the largest integer k with ``k / steps <= value``, e.g. 7 for 0.07 with 100 steps."""
    nearest = F.rint(value * steps)
    return nearest - (nearest / steps > value).cast("int")


class FixedPointAmount(NamedTuple):
    """A number split into whole units, millionths and a remainder, which can be summed independently.

    The two integer parts represent any value below a billion with up to six decimal places exactly,
    regardless of summation order. Extra digits and larger values go to the floating-point remainder,
    so no input is dropped or fails the job.
    """

    units: Column
    millionths: Column
    remainder: Column

    @classmethod
    def of(cls, value: Column) -> Self:
        """Split a double into its fixed-point components."""
        scaled = (
            F.when(F.abs(value) >= 1e9, 0.0)
            .otherwise(F.rint(value * float(_MILLION)))
            .cast("bigint")
        )
        return cls(
            _integer_divide(scaled, F.lit(_MILLION)),
            scaled % _MILLION,
            value - scaled / _MILLION,
        )

    def total(self, places: int | None = None) -> Column:
        """Return the amount as a double, rounded half away from zero if ``places`` is given."""
        as_double, as_decimal = self._joined()
        return (
            as_double
            if places is None
            else F.coalesce(F.round(as_decimal, places).cast("double"), as_double)
        )

    def per(self, count: Column, places: int | None = None) -> Column:
        """Divide the amount by ``count``. Return null if the count is 0."""
        as_double, as_decimal = self._joined()
        mean = F.try_divide(as_double, count)
        if places is None:
            return mean
        return F.coalesce(
            F.when(
                F.abs(mean) < _MAX_QUOTIENT, rounded_ratio(as_decimal, count, places)
            ),
            mean,
        )

    def _joined(self) -> tuple[Column, Column]:
        """Recombine the components as a double and as a decimal. The decimal is null on overflow."""
        exact = self.units + self.millionths * (1 / Decimal(_MILLION))
        return exact.cast("double") + self.remainder, exact + self.remainder.try_cast(
            "decimal(30, 12)"
        )


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)


def _as_decimal(value: Column) -> Column:
    return value.try_cast("decimal(30, 15)")
