"""Column constraints for the price table. Parquet accepts ``NOT NULL`` but does not enforce it."""

import operator
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteflow.frames import cast_to_schema
from quoteflow.functions.times import as_of_timestamp
from quoteflow.schemas import PRICES, REQUIRED_COLUMNS


class RequiredValueError(ValueError):
    """Raised when a batch is rejected because a required column contains nulls."""

    def __init__(self, rows_offered: int, null_rows: int, nulls: Mapping[str, int]):
        columns = ", ".join(f"{name} ({count})" for name, count in nulls.items())
        super().__init__(
            f"Refused all {rows_offered} rows: null in required column {columns}"
        )
        self.rows_offered = rows_offered
        self.null_rows = null_rows
        self.nulls = dict(nulls)


def has_required_values() -> Column:
    """Return whether all required columns in a row are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in REQUIRED_COLUMNS))


def enforce_not_null(df: DataFrame) -> DataFrame:
    """Make any action on ``df`` fail at the first null in a required column, naming the column."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"Null in required column {name}"))
            for name in REQUIRED_COLUMNS
        }
    )


def check_required(df: DataFrame) -> int:
    """Return the row count, or raise ``RequiredValueError`` if a required column contains nulls."""
    row_count, invalid_count, *column_counts = df.agg(
        F.count("*"),
        F.count_if(~has_required_values()),
        *(F.count_if(F.col(name).isNull()) for name in REQUIRED_COLUMNS),
    ).first()
    if invalid_count:
        null_counts = {
            name: n
            for name, n in zip(REQUIRED_COLUMNS, column_counts, strict=True)
            if n
        }
        raise RequiredValueError(row_count, invalid_count, null_counts)
    return row_count


def conform_to_schema(
    df: DataFrame, as_of: datetime | None = None, schema: StructType = PRICES
) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types.

    A missing ``processing_time`` defaults to ``as_of`` or the current time. Other missing optional
    columns default to null. Explicit nulls are preserved.
    """
    skip_defaults = {*REQUIRED_COLUMNS, *(name.lower() for name in df.columns)}
    defaults = {name.lower(): F.lit(None) for name in schema.names}
    defaults["processing_time"] = as_of_timestamp(as_of)
    filled_df = df.withColumns(
        {name: v for name, v in defaults.items() if name not in skip_defaults}
    )
    return cast_to_schema(filled_df, schema)
