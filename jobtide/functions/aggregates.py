"""Aggregate functions that handle undefined statistics without errors or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, covar_pop, lit, stddev_pop, try_divide, when


def total(col: Column | str) -> Column:
    """Sum an integer column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(col), lit(0))


def has_multiple_values(col: Column | str) -> Column:
    """Check for at least two distinct values, avoiding the rounding errors of `variance > 0`."""
    return F.min(col) < F.max(col)


def correlation(a: Column, b: Column) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either column is constant."""
    a, b = when(b.isNotNull(), a), when(a.isNotNull(), b)
    stddev_product = stddev_pop(a) * stddev_pop(b)
    return when(
        has_multiple_values(a) & has_multiple_values(b),
        try_divide(covar_pop(a, b), stddev_product),
    )
