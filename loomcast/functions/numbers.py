"""Numeric column expressions for sales and production quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loomcast.settings import COMPARISON_DECIMALS

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def non_negative(value: ColumnOrName) -> Column:
    """Clamp negative values to 0. Unlike `greatest`, this preserves nulls."""
    value = as_column(value)
    return F.when(value < 0, 0.0).otherwise(value)


def units_sold() -> Column:
    """Return weekly sales, clamped to 0 for weeks in which returns exceed sales."""
    return non_negative("weekly_sales")


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round away floating-point error so that comparisons don't depend on summation order."""
    return F.round(value, COMPARISON_DECIMALS)


def is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or 0 if either is null or `total` is 0."""
    return F.coalesce(F.try_divide(as_column(part) * 100.0, total), F.lit(0.0))


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null_values = F.array_compact(values)
    return F.try_divide(
        F.aggregate(non_null_values, F.lit(0.0), lambda acc, x: acc + x),
        F.array_size(non_null_values),
    )


def round_to_units(total: ColumnOrName, at_least_one: Column | None = None) -> Column:
    """Round a forecast total half-to-even to a production quantity. Negative and null totals become 0.

    Where `at_least_one` is true, the result is at least 1.
    """
    total = F.greatest(total, F.lit(0.0))
    # Decimal rounding is slow, so apply it only near a .5 boundary, where it can change the result.
    is_near_half = F.abs(total - F.rint(total)) > 0.4999
    units = F.rint(
        F.when(is_near_half, round_for_comparison(total)).otherwise(total)
    ).cast("bigint")
    return (
        units
        if at_least_one is None
        else F.greatest(units, at_least_one.cast("bigint"))
    )
