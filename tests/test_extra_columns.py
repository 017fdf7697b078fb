"""Test price table schema evolution for extra payload keys. All payloads are synthetic."""

import json
from collections import Counter

import pytest

from quoteflow import schemas
from quoteflow.frames import as_struct
from quoteflow.operators.ingest import LoadRules
from quoteflow.plans.load import load_topic, load_with_extras
from quoteflow.queries.common_sql import QUOTES
from quoteflow.queries.tables import APPENDED_TABLE_SQL, schema_evolution_load
from tests.builders import NOW, ScriptedTopic, make_prices_df, make_quote_payload
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
)

ROW = ("A", 1.5, NOW, "bar", NOW)

UNPARSED_JSON_FIELDS = [
    '"volume":"12"',
    '"volume":12.0',
    '"volume":1e3',
    '"volume":null',
    '"volume":[5]',
    '"volume":9223372036854775808',
    '"Volume":5',
    '"x":0.12345678901234567890123,"y":NaN,"z":true',
    '"x":{"price":[1,"2",{"":null}],"volume":3},"y":[],"z":{}',
    r'"a|":"|","[b]":"{\"c\": 1|}","é\n":"1|","":"","\\":"\\"',
    '"long":"' + r"\n" * 20_000 + '"',
]
CASES = [
    *((fields, None, f"{{{fields}}}") for fields in UNPARSED_JSON_FIELDS),
    ('"volume": -9223372036854775808', -(2**63), None),
    ('"volume": "x", "volume" :\n3', 3, None),
    ('"volume": 3, "k": 1, "volume": "x", "k": 2', None, '{"volume":"x","k":2}'),
    (r'"volume": 4, "_seal": "s"', 4, '{"_seal":"s"}'),
]


def test_extra_fields_preserve_types_nesting_and_precision(spark, work, table):
    payloads = [
        make_quote_payload(str(i))[:-1] + f", {case[0]}}}".encode()
        for i, case in enumerate(CASES)
    ]
    load_with_extras(ScriptedTopic(spark, work.path("topic"), *payloads), table)
    expected = [(str(i), *case[1:]) for i, case in enumerate(CASES)]
    assert_same_rows(table.read().select("symbol", "volume", "extras"), expected)


def test_new_columns_are_null_for_existing_rows_and_old_schema_writers(
    spark, work, table
):
    table.append(make_prices_df(spark, [ROW]))
    for _ in range(2):
        table.add_columns(schemas.EXTRA_COLUMNS)
        table.provision()
    load_topic(
        ScriptedTopic(spark, work.path("topic"), make_quote_payload()),
        table,
        LoadRules(NOW),
    )
    table.append(make_prices_df(spark, [ROW]), token="batch")
    assert_same_rows(table.read(), [(*ROW, None, None)] * 3)
    with pytest.raises(ValueError, match="another type"):
        table.add_columns(as_struct("VOLUME STRING"))


def test_full_load_matches_reference_parser(spark, snapshot):
    def parse_volume_and_extras(document):
        fields = json.loads(document)
        extras = {key: fields[key] for key in fields.keys() - schemas.QUOTE_FIELDS}
        is_int64 = (
            type(extras.get("volume")) is int and -(2**63) <= extras["volume"] < 2**63
        )
        return extras.pop("volume") if is_int64 else None, json.dumps(
            extras or None, sort_keys=True
        )

    loaded_df = schema_evolution_load(spark, snapshot)
    assert_matches_sql(loaded_df.drop("volume", "extras"), snapshot, APPENDED_TABLE_SQL)
    query = f"""
        WITH {QUOTES} SELECT symbol, timestamp, document FROM loadable
        UNION ALL SELECT symbol, timestamp, '{{}}' FROM stock_prices
    """
    expected = [
        (*key, *parse_volume_and_extras(text))
        for *key, text in collect_rows(run_duckdb_query(snapshot, query))
    ]
    actual = [
        (*row, json.dumps(json.loads(extras or "null"), sort_keys=True))
        for *row, extras in collect_rows(
            loaded_df.select("symbol", "timestamp", "volume", "extras")
        )
    ]
    assert Counter(actual) == Counter(expected)
