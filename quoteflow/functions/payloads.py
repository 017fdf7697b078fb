"""JSON serialization and parsing of the topic's quote payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

from quoteflow.schemas import QUOTE_FIELDS, quote_schema

_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
# Group 1 is a whole key with its colon. Groups 2 and 3 are the quotes around a string value.
_KEY_OR_STRING = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")'

# Spark also accepts these forms of infinity, which are invalid as JSON (unquoted) or as prices.
_NONSTANDARD_INFINITY = r"(?:[+-]INF|\+Infinity)"
_UNQUOTED_NONSTANDARD_INFINITY = rf'\A(?:"{_STRING_BODY}"|[^"+-]++|(?!{_NONSTANDARD_INFINITY})[+-])*+{_NONSTANDARD_INFINITY}'
_QUOTED_INFINITY_PRICE = rf'("price"\s*+:\s*+)"{_NONSTANDARD_INFINITY}"'

_SENTINEL_KEY = "_seal"

# Encode each leaf as a string that preserves its type: "a" becomes "|a" and 1.50 becomes "1.50|".
_WRAP_LEAVES = (rf'"({_STRING_BODY})"|([^\s"{{}}\[\],:]++)', '"$2|$1"')
_UNWRAP_LEAVES = (rf'(")\|({_STRING_BODY}")|"([^"|]++)\|"', "$1$2$3")

# Printable ASCII without quotation marks or backslashes.
_PLAIN_STRING = r'"[#-\[ !\]-~]*+"'
_PLAIN_NUMBER = r"(?:0|[1-9]\d{0,15}+)(?:\.\d{1,20}+)?"
_FAST_PATH_QUOTE = (
    rf'\A\{{"symbol": ?{_PLAIN_STRING}, ?"price": ?{_PLAIN_NUMBER}, ?'
    rf'"timestamp": ?{_PLAIN_STRING}, ?"market_timestamp": ?{_PLAIN_STRING}\}}\z'
)


def json_encode() -> Column:
    """Serialize the quote columns as UTF-8 JSON bytes, including null fields."""
    return F.to_json(F.struct(*QUOTE_FIELDS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def decode_payload(value: Column) -> Column:
    """Decode message bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def json_parse(text: Column, schema: DataType) -> Column:
    """Parse a single JSON object into a struct or map, returning null for any other input.

    Unknown keys are ignored, and a value of the wrong type nulls only its own field.
    """
    # from_json ignores trailing content and treats malformed input like ``{}``. To detect both,
    # wrap the text in an array with a sentinel that is only reached after one well-formed value.
    # The sentinel contains a hash of the text, so the input cannot forge it.
    digest = F.md5(text)
    with_sentinel = F.concat(
        F.lit("["), text, F.lit(f',{{"{_SENTINEL_KEY}":"'), digest, F.lit('"}]')
    )
    is_struct = isinstance(schema, StructType)
    element_type = (
        StructType([*schema]).add(_SENTINEL_KEY, StringType()) if is_struct else schema
    )

    def extract_valid_object(elements: Column) -> Column:
        is_well_formed = (F.size(elements) == 2) & (
            F.get(elements, 1)[_SENTINEL_KEY] == digest
        )
        value = elements[0].dropFields(_SENTINEL_KEY) if is_struct else elements[0]
        return F.when(
            is_well_formed
            & ~(
                _may_have_nonstandard_infinity(text)
                & text.rlike(_UNQUOTED_NONSTANDARD_INFINITY)
            ),
            value,
        )

    # Bind the result to a lambda variable so it is evaluated once despite three references.
    parsed = F.array(
        F.from_json(
            with_sentinel, ArrayType(element_type), {"allowSingleQuotes": "false"}
        )
    )
    return F.transform(parsed, extract_valid_object)[0]


def parse_quote(value: Column, price_type: DataType = FloatType()) -> Column:
    """Parse message bytes with the quote schema, following the rules of ``json_parse``.

    Over 90% of payloads are plain ASCII in the publishers' standard layout. A fast path splits
    those on quotation marks, giving the same fields much faster than creating a parser per row.
    """
    text = value.cast("string")

    def get_token_from_start(position: int) -> Column:
        return F.substring_index(F.substring_index(text, '"', position), '"', -1)

    def get_token_from_end(position: int) -> Column:
        return F.substring_index(F.substring_index(text, '"', -position), '"', 1)

    fast_path_quote = F.struct(
        get_token_from_start(4).alias("symbol"),
        F.btrim(get_token_from_start(7), F.lit(":, ")).cast(price_type).alias("price"),
        get_token_from_end(6).alias("timestamp"),
        get_token_from_end(2).alias("market_timestamp"),
    )
    decoded = decode_payload(value)
    sanitized = F.when(
        _may_have_nonstandard_infinity(text),
        F.regexp_replace(decoded, _QUOTED_INFINITY_PRICE, "$1null"),
    )
    payload_array = F.array(sanitized.otherwise(decoded))
    parsed = F.transform(
        payload_array, lambda payload: json_parse(payload, quote_schema(price_type))
    )[0]
    return F.when(text.rlike(_FAST_PATH_QUOTE), fast_path_quote).otherwise(parsed)


def json_key_types(value: Column) -> Column:
    """Return ``(json_key, json_type)`` for each top-level entry in order, or null if invalid."""

    def build_entry(key: Column, json_type: Column) -> Column:
        return F.struct(key.alias("json_key"), json_type.alias("json_type"))

    def infer_json_type(text: Column) -> Column:
        return (
            F.when(text.isNull(), "null")
            .when(text == "", "string")
            .when(text.startswith("{"), "object")
            .when(text.startswith("["), "array")
            .when(text.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    # Blank out string values so that each value's type can be inferred from its text.
    blanked_json = F.regexp_replace(decode_payload(value), _KEY_OR_STRING, "$1$2$3")
    entries = F.map_entries(
        json_parse(blanked_json, MapType(StringType(), StringType()))
    )
    parsed_types = F.transform(
        entries,
        lambda entry: build_entry(entry["key"], infer_json_type(entry["value"])),
    )
    fast_path_types = [
        build_entry(F.lit(k), F.lit("number" if k == "price" else "string"))
        for k in QUOTE_FIELDS
    ]
    return F.when(
        value.cast("string").rlike(_FAST_PATH_QUOTE), F.array(*fast_path_types)
    ).otherwise(parsed_types)


def extract_extra_fields(value: Column) -> Column:
    """Extract ``volume`` and ``extras`` from a payload that is known to be a JSON object.

    ``volume`` is that key's value if it is an unquoted integer that fits in 64 bits. ``extras`` is
    a JSON object of all other entries outside the quote schema, or null if there are none. Types,
    nesting and numeric digits are preserved. For duplicate keys, the last value is used.
    """

    def to_json_string(text: Column) -> Column:
        return F.btrim(F.to_json(F.array(text)), F.lit("[]"))

    def serialize_entry(entry: Column) -> Column:
        entry_value = entry["value"]
        is_nested = F.left(entry_value, F.lit(1)).isin("{", "[")
        value_json = F.when(is_nested, entry_value).otherwise(
            to_json_string(entry_value)
        )
        return F.concat(to_json_string(entry["key"]), F.lit(":"), value_json)

    def parse_volume(entry: Column) -> Column:
        digits = F.regexp_extract(entry["value"], r"\A(-?\d++)\|", 1)
        return F.when(entry["key"] == "|volume", digits.try_cast("long"))

    def is_extra(entry: Column) -> Column:
        is_quote_field = entry["key"].isin([f"|{name}" for name in QUOTE_FIELDS])
        return ~is_quote_field & parse_volume(entry).isNull()

    def deduplicate_keys(entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            later_entries = F.slice(entries, index + 2, F.size(entries))
            return ~F.array_contains(later_entries["key"], entry["key"])

        return F.filter(entries, is_last_occurrence)

    def split_volume_and_extras(entries: Column) -> Column:
        serialized = F.array_join(
            F.transform(F.filter(entries, is_extra), serialize_entry), ","
        )
        extras = F.concat(
            F.lit("{"), F.regexp_replace(serialized, *_UNWRAP_LEAVES), F.lit("}")
        )
        return F.struct(
            F.array_max(F.transform(entries, parse_volume)).alias("volume"),
            F.when(F.exists(entries, is_extra), extras).alias("extras"),
        )

    text = value.cast("string")
    wrapped_map = F.from_json(
        F.regexp_replace(text, *_WRAP_LEAVES), "MAP<STRING, STRING>"
    )
    entries = F.transform(F.array(F.map_entries(wrapped_map)), deduplicate_keys)
    return F.when(
        ~text.rlike(_FAST_PATH_QUOTE), F.transform(entries, split_volume_and_extras)[0]
    )


def _may_have_nonstandard_infinity(text: Column) -> Column:
    """Run a cheap substring check so that nearly all payloads can skip the infinity regexes."""
    return text.contains("INF") | text.contains("+Infinity")
