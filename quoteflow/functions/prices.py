"""Price arithmetic and validation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Splits a double into high and low parts whose small multiples are exact (Dekker, 1971).
_SPLITTER = 2.0**27 + 1
# At or above this many cents, adjacent doubles are more than a cent apart.
_CENT_PRECISION_LIMIT = 2.0**53


def round_price(price: Column) -> Column:
    """Round the exact binary value to cents, half to even, matching Python's ``round(price, 2)``.

    2.675 is stored just below the midpoint and rounds to 2.67, whereas Spark's ``round`` and
    ``bround`` convert via a decimal string and return 2.68. Null, NaN and infinity pass through.
    """
    cents = price * 100.0
    rounded_cents = F.rint(cents)
    # Floating-point error only matters when the product is an exact tie. Its sign breaks the tie.
    price_high = price * _SPLITTER - (price * _SPLITTER - price)
    error = (price_high * 100.0 - cents) + (price - price_high) * 100.0
    return (
        F.when(F.isnan(price) | (F.abs(cents) >= _CENT_PRECISION_LIMIT), price)
        .when(
            (F.abs(cents - rounded_cents) != 0.5) | (error == 0), rounded_cents / 100.0
        )
        .otherwise((cents + F.signum(error) * 0.5) / 100.0)
    )


def widen_price(price: Column) -> Column:
    """Cast a parsed 32-bit price to the table's double type. 187.44 becomes 187.44000244140625."""
    return price.cast("double")


def is_finite(value: Column) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so this also excludes NaN."""
    return F.abs(value) < math.inf


def is_positive_finite(value: Column) -> Column:
    """Check that a value is positive and finite. Supports predicate pushdown."""
    return (value > 0) & (value < math.inf)


def traded_volume(volume: Column) -> Column:
    """Return the volume, replacing the feed's null and negative placeholders with 0."""
    return F.greatest(volume, F.lit(0))
