"""Ticker symbol normalization."""

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy_symbol(symbol: Column) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.trim(symbol), string.ascii_lowercase, string.ascii_uppercase)


def canonical_symbol(symbol: Column) -> Column:
    """Normalize to Unicode NFKC, trim surrounding spaces and uppercase regardless of locale.

    Spark has no Unicode normalization, so this uses a Python UDF. Apply it to distinct symbols.
    """

    @F.arrow_udf("string")
    def normalize_symbols(symbols: pa.Array) -> pa.Array:
        normalized = [
            text and unicodedata.normalize("NFKC", text).strip(" ").upper()
            for text in symbols.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return normalize_symbols(symbol)
