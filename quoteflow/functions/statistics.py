"""Aggregates that handle constant series safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(column: Column | str) -> Column:
    """Check for multiple distinct values in a group, without the rounding error of a variance."""
    return F.min(column) < F.max(column)


def safe_corr(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (``corr`` raises)."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(has_multiple_values(x) & has_multiple_values(y), coefficient)
