"""Format conversations as training text with a loss mask, using only Spark expressions.

With the default template, a user turn followed by two assistant turns becomes::

    <s><|turn|>user<|text|>Hi<|end|><|turn|>assistant<|text|>Hello<|more|>again<|end|></s>
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.frames import with_costly_column
from quoteflow.llm.ordering import RangeOrder
from quoteflow.llm.tables import stage_to_parquet
from quoteflow.operators.joins import Lookup

TURNS_PER_PART = 256

_TURN_ORDER = ("unnumbered", "turn", "role", "text")

# Prefix length of role and text used for range partitioning; the rest only sorts within a range.
_HEAD_CHARS = 64


@dataclass(frozen=True)
class Template:
    """Chat template with the delimiters for conversations, messages and turns within a message.

    ``reserved`` lists other control strings that must never appear in a text. Escaping inserts a
    backslash after the first character of a control string and doubles existing backslashes.
    """

    begin: str = "<s>"
    finish: str = "</s>"
    role: str = "<|turn|>"
    text: str = "<|text|>"
    more: str = "<|more|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        if any(len(string) < 2 or "\\" in string for string in self.control_strings):
            raise ValueError(
                "A control string has two or more characters and no backslash"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (*astuple(self)[:-1], *self.reserved)

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(re.escape, self.control_strings))
        return F.regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns_df: DataFrame,
    template: Template = Template(),
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into ``conv_id, part, formatted, loss_spans``.

    Consecutive turns with the same role are merged into one message. ``loss_spans`` holds the
    ``start`` and ``length``, in code points, of each escaped text from ``trained_role``.
    Conversations are split every ``turns_per_part`` turns, regardless of turn numbering, so a very
    long one is never collected in a single task. Each part is a complete training example, and
    ``is_whole`` is true if the conversation was not split. Texts are never truncated.

    A null text or role is treated as an empty string. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("A part holds at least one turn")
    escaped = F.transform(
        "turns",
        lambda turn: F.struct(
            *(template.escape(turn[key]).alias(key) for key in ("role", "text"))
        ),
    )
    parts_df = _group_into_parts(turns_df, turns_per_part).withColumn(
        "messages", _merge_turns(escaped)
    )
    segments = _render_segments(F.col("messages"), template, trained_role)
    rendered = F.transform(
        "pieces", lambda segment: F.concat(segment["marks"], segment["text"])
    )
    suffix = F.lit(template.end + template.finish)
    return with_costly_column(parts_df, "pieces", segments).select(
        "conv_id",
        "part",
        F.concat(F.array_join(rendered, ""), suffix).alias("formatted"),
        _loss_spans(F.col("pieces")).alias("loss_spans"),
        "is_whole",
    )


def parse_turns(formatted: Column, template: Template = Template()) -> Column:
    """Parse formatted text back into the ``role`` and ``text`` of each original turn."""

    def parse_message(message: Column) -> Column:
        role = F.substring_index(message, template.text, 1)
        body = F.substring_index(
            F.substring_index(message, template.text, -1), template.end, 1
        )
        return F.transform(
            F.split(body, re.escape(template.more)),
            lambda text: F.struct(
                template.unescape(role).alias("role"),
                template.unescape(text).alias("text"),
            ),
        )

    messages = F.filter(
        F.split(formatted, re.escape(template.role)), lambda _, index: index > 0
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_trained_texts(
    formatted: Column, loss_spans: Column, template: Template = Template()
) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""
    return F.transform(
        loss_spans,
        lambda span: template.unescape(
            F.substr(formatted, span["start"] + 1, span["length"])
        ),
    )


def _group_into_parts(turns_df: DataFrame, part_size: int) -> DataFrame:
    """Return ``conv_id, part, is_whole`` rows with at most ``part_size`` sorted ``turns`` each."""
    keyed_df = turns_df.select(
        "conv_id",
        F.xxhash64("conv_id").alias("conv_key"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    oversized = Lookup(
        keyed_df.groupBy("conv_key")
        .count()
        .filter(F.col("count") > part_size)
        .drop("count")
    )
    unsplit_df = (
        oversized.join_to(keyed_df, ["conv_key"], "turn", "left_anti")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"))
        .withColumns({"part": F.lit(0).cast("long"), "is_whole": F.lit(True)})
    )
    if not oversized.size:
        return unsplit_df
    split_df = _split_long_conversations(
        oversized.join_to(keyed_df, ["conv_key"], "turn", "left_semi"), part_size
    )
    return unsplit_df.unionByName(split_df.withColumn("is_whole", F.lit(False)))


def _split_long_conversations(df: DataFrame, part_size: int) -> DataFrame:
    """Split conversations by numbering turns across tasks. Duplicates shuffle as a row and count."""
    prefix = F.left(F.concat("role", F.lit("\0"), "text"), F.lit(_HEAD_CHARS))
    distinct_df = df.groupBy(*df.columns).agg(
        F.count("*").alias("copies"), prefix.alias("head")
    )
    order = RangeOrder(
        stage_to_parquet(distinct_df, "turns"),
        ["conv_key", "unnumbered", "turn", "head"],
    )
    start = F.col("before")
    end = F.col("before") + F.col("copies")
    part_start = F.col("part") * part_size
    copies_in_part = F.least(end, part_start + part_size) - F.greatest(
        start, part_start
    )
    counted_turns = F.sort_array(
        F.collect_list(F.struct(*_TURN_ORDER, copies_in_part.cast("int").alias("held")))
    )
    repeated_turns = F.transform(
        counted_turns,
        lambda turn: F.array_repeat(turn.dropFields("held"), turn["held"]),
    )
    return (
        order.with_total_before(
            "before", F.col("copies"), ["conv_key"], ties=["role", "text"]
        )
        .withColumn(
            "part",
            F.explode(
                F.sequence(F.floor(start / part_size), F.floor((end - 1) / part_size))
            ),
        )
        .groupBy("conv_id", "part")
        .agg(F.flatten(repeated_turns).alias("turns"))
    )


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same ``role`` into a message with their ``texts``."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        is_same_role = last_message["role"].eqNullSafe(turn["role"])
        previous_texts = F.when(is_same_role, last_message["texts"]).otherwise(
            F.array()
        )
        message = F.struct(
            turn["role"].alias("role"),
            F.array_append(previous_texts, turn["text"]).alias("texts"),
        )
        completed_messages = F.slice(
            messages, 1, F.size(messages) - is_same_role.cast("int")
        )
        return F.array_append(completed_messages, message)

    empty_messages = F.array().cast("ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>")
    return F.aggregate(turns, empty_messages, add_turn)


def _render_segments(messages: Column, template: Template, trained_role: str) -> Column:
    """Return each escaped ``text`` with its leading delimiters (``marks``) and ``trained`` flag."""

    def render_message(message: Column, message_index: Column) -> Column:
        prefix = F.when(message_index == 0, template.begin).otherwise(template.end)
        header = F.concat(
            prefix, F.lit(template.role), message["role"], F.lit(template.text)
        )
        return F.transform(
            message["texts"],
            lambda text, index: F.struct(
                F.when(index == 0, header).otherwise(template.more).alias("marks"),
                text.alias("text"),
                (message["role"] == template.escape(F.lit(trained_role))).alias(
                    "trained"
                ),
            ),
        )

    return F.flatten(F.transform(messages, render_message))


def _loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc["end"] + F.length(segment["marks"])
        length = F.length(segment["text"])
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = acc["spans"]
        spans = F.when(segment["trained"], F.array_append(spans, span)).otherwise(spans)
        return F.struct((start + length).alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("ARRAY<STRUCT<start: INT, length: INT>>")
    initial = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(segments, initial, add_segment)["spans"]
