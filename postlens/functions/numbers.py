"""Exact arithmetic on counts, avoiding floating-point rounding and 64-bit integer overflow."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, struct


def or_zero(count: Column) -> Column:
    """Coalesce a null count to 0."""
    return coalesce(count, lit(0))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals. Each must be below 10^16."""
    return left.cast("decimal(16,0)") * right.cast("decimal(16,0)")


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return a sort key that ties only for equal fractions. Denominators must be positive and below 10^14."""
    remainder = numerator % denominator
    quotient = ((numerator - remainder) / denominator).cast("long")
    # Scaling gives 22 decimal places and division adds six more; distinct fractions differ by more than 10^-28.
    scaled_fraction = (
        remainder.cast("decimal(14,0)")
        * lit(Decimal(10**22))
        / denominator.cast("decimal(14,0)")
    )
    return struct(quotient.alias("whole"), scaled_fraction.alias("rest"))
