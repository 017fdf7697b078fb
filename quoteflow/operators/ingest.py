"""Parse raw messages into price rows. All operations are shuffle-free and support streaming."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType

from quoteflow.frames import with_costly_column
from quoteflow.functions.payloads import parse_quote
from quoteflow.functions.prices import is_finite, widen_price
from quoteflow.functions.times import as_of_timestamp, parse_timestamp
from quoteflow.operators.constraints import has_required_values
from quoteflow.schemas import QUOTE_FIELDS

Transform = Callable[[DataFrame], DataFrame]

MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")


def flatten_quotes(
    messages: DataFrame, price_type: DataType = FloatType()
) -> DataFrame:
    """Add each message's four raw quote fields and an ``is_object`` flag.

    All four fields are null if the payload is not a JSON object. The message timestamp is renamed
    to ``sent_at`` to avoid colliding with the quote's ``timestamp``.
    """
    return (
        messages.withColumnRenamed("timestamp", "sent_at")
        .transform(with_costly_column, "quote", parse_quote(F.col("value"), price_type))
        .select("*", "quote.*", F.col("quote").isNotNull().alias("is_object"))
        .drop("quote")
    )


def parse_messages(
    messages: DataFrame, price_type: DataType = FloatType()
) -> DataFrame:
    """Apply ``flatten_quotes`` and parse the poll time as a timestamp, or null if unparseable."""
    poll_time = parse_timestamp(F.col("timestamp"))
    return with_costly_column(
        flatten_quotes(messages, price_type), "timestamp", poll_time
    )


def is_valid() -> Column:
    """Check for a non-null symbol (even empty) and a price > 0 (even NaN or inf). Never null."""
    price = F.col("price")
    # NaN > 0 is true in Spark, but the statistics used to prune cached batches ignore NaN.
    return (
        F.col("symbol").isNotNull() & price.isNotNull() & ((price > 0) | F.isnan(price))
    )


def is_loadable() -> Column:
    """Check that a quote is valid and its poll time was parsed. Never null."""
    return is_valid() & F.col("timestamp").isNotNull()


def rejection_reason() -> Column:
    """Return the first rejection reason for a parsed message, or null if it is loadable."""
    return (
        F.when(F.col("value").isNull() | (F.length("value") == 0), "no_payload")
        .when(~F.col("is_object"), "malformed")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("price").isNull(), "no_price")
        .when(F.col("price") <= 0, "price_not_positive")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
    )


def parse_loadable_quotes(messages: DataFrame) -> DataFrame:
    """Parse messages and return the loadable quotes, with prices as they would be stored."""
    loadable_df = parse_messages(messages).filter(is_loadable())
    return loadable_df.withColumn("price", widen_price(F.col("price")))


def parse_finite_quotes(messages: DataFrame) -> DataFrame:
    """Parse messages and return the loadable quotes that have a finite price."""
    return parse_loadable_quotes(messages).filter(is_finite(F.col("price")))


def with_processing_time(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add the same ``processing_time`` to every row."""
    return df.withColumn("processing_time", as_of_timestamp(as_of))


def process_quotes(
    parsed_df: DataFrame, as_of: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return valid quotes with ``processing_time`` and ``keep`` columns. Poll times may be null."""
    return with_processing_time(
        parsed_df.filter(is_valid()).select(*keep, *QUOTE_FIELDS), as_of
    )


@dataclass(frozen=True)
class LoadRules:
    """Rules for converting messages to price rows, shared by all load types.

    ``as_of`` fixes the processing time. ``transforms`` run in order on rows with the table's
    columns and must preserve any extra columns. ``price_type`` sets the precision for parsing
    prices. A valid quote missing a required value is dropped, or fails the load if ``strict``.
    """

    as_of: datetime | None = None
    transforms: Sequence[Transform] = ()
    price_type: DataType = FloatType()
    strict: bool = False

    def parse(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages, self.price_type)

    def price_rows(self, parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Build the rows to load into the price table, with the message columns in ``keep``."""
        required_filter = F.lit(True) if self.strict else has_required_values()
        quotes = process_quotes(parsed_df, self.as_of, keep)
        prices = quotes.withColumn("price", widen_price(F.col("price"))).filter(
            required_filter
        )
        return reduce(DataFrame.transform, self.transforms, prices).filter(
            required_filter
        )
