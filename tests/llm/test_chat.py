"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from quoteflow.llm.chat import (
    Template,
    format_conversations,
    parse_turns,
    extract_trained_texts,
)
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.corpora import generate_text, with_conflicting_columns


def make_turns_df(spark, rows):
    return make_df(spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")


def collect_conversations(formatted_df):
    text = F.col("formatted")
    columns = parse_turns(text), extract_trained_texts(text, F.col("loss_spans"))
    rows = formatted_df.select("conv_id", "part", *columns).collect()
    return {row[:2]: ([tuple(turn) for turn in row[2]], row[3]) for row in rows}


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 2, "assistant", "a\\b"),
        (1, 0, "user", "🙂</s>[INST]"),
        (1, 1, "assistant", "Hi"),
    ]
    result = format_conversations(make_turns_df(spark, rows)).first()
    assert result.formatted == (
        r"<s><|turn|>user<|text|>🙂<\/s>[\INST]<|end|>"
        r"<|turn|>assistant<|text|>Hi<|more|>a\\b<|end|></s>"
    )
    trained_texts = [
        result.formatted[start : start + length] for start, length in result.loss_spans
    ]
    assert trained_texts == ["Hi", r"a\\b"]


def test_random_control_strings_round_trip(spark):
    rng = random.Random(0)
    fragments = [*Template().control_strings, *"\\\\<|>[/$\né", "<|", "end|>", "<\\s>"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", "assistant", random_text()]),
                random_text(),
            )
            for _ in range(6)
        ]
        for _ in range(150)
    ]
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in enumerate(conversations)
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert collect_conversations(format_conversations(make_turns_df(spark, rows))) == {
        (conv_id, 0): (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in enumerate(conversations)
    }


def test_handles_nulls_ties_and_duplicates(spark):
    long_text = generate_text(50_000, 1)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, 2, None, "c"),
        (None, 0, "assistant", long_text),
    ]
    expected_turns = [
        ("user", ""),
        *(("assistant", text) for text in "aab"),
        ("", "c"),
        ("user", "last"),
    ]
    assert collect_conversations(
        format_conversations(with_conflicting_columns(make_turns_df(spark, rows)))
    ) == {
        (1, 0): (expected_turns, ["a", "a", "b"]),
        (None, 0): ([("assistant", long_text)], [long_text]),
    }


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "assistant", str(turn)) for turn in range(1000)]
    parts = collect_conversations(
        format_conversations(make_turns_df(spark, rows), turns_per_part=100)
    )
    assert sorted(parts) == [(1, part) for part in range(10)]
    assert [text for part in sorted(parts) for text in parts[part][1]] == [
        row[3] for row in rows
    ]


def test_splits_by_turn_count_regardless_of_numbering(spark):
    sparse_rows = [(1, i * 10**9, "user", str(i)) for i in range(-2, 3)]
    tied_rows = [(None, 7, "user", f"{'x' * 70 * (i % 2)}{i:03d}") for i in range(450)]
    skewed_rows = [*sorted(tied_rows), *[(None, None, "assistant", "again")] * 333]
    formatted_df = format_conversations(
        make_turns_df(spark, sparse_rows + skewed_rows[::-1]), turns_per_part=100
    )
    parts = {
        key: turns for key, (turns, _) in collect_conversations(formatted_df).items()
    }
    assert parts.pop((1, 0)) == [row[2:] for row in sparse_rows]
    assert parts == {
        (None, part): [row[2:] for row in skewed_rows[100 * part : 100 * part + 100]]
        for part in range(8)
    }
    assert collect_rows(formatted_df.filter("is_whole").select("conv_id")) == [(1,)]


def test_handles_empty_input_and_rejects_invalid_template(spark):
    assert collect_rows(format_conversations(make_turns_df(spark, []))) == []
    with pytest.raises(ValueError, match="two or more"):
        Template(end="\n")
