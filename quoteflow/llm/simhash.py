"""SimHash fingerprints of word windows, and their multi-index blocks, using built-in expressions.

The 64 vote counters of a window are stored as bit planes: the long ``p0`` holds the lowest bit of
every counter, ``p1`` the next, and so on. A few bitwise operations then add all 64 at once. Votes
are summed once for each *chunk* of 2, 4, 8, ... words, and a window is three or four such chunks.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 4
BLOCK_BITS = 16

# Long texts are split into overlapping segments of this many words to bound array sizes.
SEGMENT_WORDS = 2048

# Words up to this many bytes are mostly stop words.
_SHORT_WORD_LENGTH = 3


class WindowShape(NamedTuple):
    """A sliding window of ``chunks`` chunks of ``2 ** level`` words, with a stride of one chunk."""

    level: int
    chunks: int

    @property
    def stride(self) -> int:
        return 1 << self.level

    @property
    def words(self) -> int:
        return self.stride * self.chunks

    @property
    def reach(self) -> int:
        """The passage length that contains a full window and the next word at any alignment."""
        return self.words + self.stride


# Sorted by ascending size. Longer items are covered by multiple windows of the largest shape.
WINDOW_SHAPES = tuple(
    WindowShape(level, chunks) for level in range(6) for chunks in (3, 4)
)


def select_window_shape(n_words: Column) -> Column:
    """Return the ``WINDOW_SHAPES`` index of the largest window guaranteed to fit in ``n_words``."""
    min_lengths = F.lit([shape.reach for shape in WINDOW_SHAPES])
    return F.size(F.filter(min_lengths, lambda min_length: min_length <= n_words)) - 1


def fingerprint_windows(df: DataFrame, shape_ids: Sequence[int]) -> DataFrame:
    """Explode the array ``words`` into one row of ``shape, start, fingerprint`` per window.

    Each word except a text's last contributes one vote. A short word is hashed with the next one;
    otherwise, the few most frequent words would give all long windows similar fingerprints.
    """
    passthrough_cols = [name for name in df.columns if name != "words"]
    max_level = max(WINDOW_SHAPES[shape_id].level for shape_id in shape_ids)
    chunked = _split_into_segments(
        df,
        passthrough_cols,
        overlap=max(WINDOW_SHAPES[shape_id].words for shape_id in shape_ids),
    )
    for level in range(max_level):
        chunked = chunked.withColumn(
            f"level{level + 1}", _sum_chunk_pairs(level, max_level)
        )
    shapes_sql = ", ".join(
        f"named_struct('shape', {shape_id}, 'level', {level}, 'chunks', {chunks}, "
        f"'votes', {_level_counters_sql(level, max_level)})"
        for shape_id in shape_ids
        for level, chunks in [WINDOW_SHAPES[shape_id]]
    )
    last_start = f"least(size(votes) - chunks, shiftright({SEGMENT_WORDS}, level) - 1)"
    windows = (
        chunked.selectExpr(*passthrough_cols, "segment", f"inline(array({shapes_sql}))")
        .withColumn(
            "at",
            F.expr(f"explode(IF({last_start} >= 0, sequence(0, {last_start}), NULL))"),
        )
        .withColumn(
            "start", F.expr(f"segment * {SEGMENT_WORDS} + shiftleft(at, level)")
        )
    )
    return _with_majority_fingerprint(windows, max_level + 1).select(
        *passthrough_cols, "shape", "start", "fingerprint"
    )


def block_keys(shape_col: str, fingerprint_col: str) -> Column:
    """Return one key per fingerprint block, encoding the window shape, block index and bits."""
    keys_sql = ", ".join(
        f"shiftleft(bigint({shape_col}) * {BLOCKS} + {block}, {BLOCK_BITS})"
        f" | (shiftright({fingerprint_col}, {block * BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1})"
        for block in range(BLOCKS)
    )
    return F.expr(f"array({keys_sql})")


def block_flip_masks(radius: int) -> list[int]:
    """Return the XOR masks for the block key variants under which to index a fingerprint.

    Fingerprints within Hamming distance ``radius`` differ by at most ``radius // BLOCKS`` bits in
    some block, so such an index has no false negatives (Norouzi et al., 2012).
    """
    return [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), num_flips)
    ]


def _split_into_segments(
    df: DataFrame, passthrough_cols: list[str], overlap: int
) -> DataFrame:
    """Return one row per ``segment`` of a text, with its word hashes (the votes) in ``level0``."""

    def hash_word(word: Column, next_word: Column) -> Column:
        return F.xxhash64(
            word, F.when(F.octet_length(word) <= _SHORT_WORD_LENGTH, next_word)
        )

    num_votes = F.greatest(F.size("words") - 1, F.lit(0))
    votes = F.zip_with(
        F.slice("words", 1, num_votes), F.slice("words", 2, num_votes), hash_word
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("votes") - 1, F.lit(0)), F.lit(SEGMENT_WORDS)
    )
    segments = F.transform(
        starts, lambda start: F.slice("votes", start + 1, SEGMENT_WORDS + overlap)
    )
    hashed = df.select(*passthrough_cols, votes.alias("votes"))
    return hashed.select(
        *passthrough_cols, F.posexplode(segments).alias("segment", "level0")
    )


def _add_counters_sql(left: Sequence[str], right: Sequence[str]) -> list[str]:
    """Return SQL for each bit plane of the sum of two counters, using a ripple-carry adder."""
    planes = [f"({left[0]} ^ {right[0]})"]
    carry = f"({left[0]} & {right[0]})"
    for a, b in zip(left[1:], right[1:], strict=True):
        planes.append(f"({a} ^ {b} ^ {carry})")
        carry = f"(({a} & {b}) | (({a} | {b}) & {carry}))"
    return [*planes, carry]


def _counter_struct_sql(planes: Sequence[str], max_level: int) -> str:
    """Return SQL for a struct of ``planes``, zero-padded to the counter width at ``max_level``."""
    padded = [*planes, *["0L"] * (max_level + 1 - len(planes))]
    fields = ", ".join(f"{plane} AS p{index}" for index, plane in enumerate(padded))
    return f"struct({fields})"


def _level_counters_sql(level: int, max_level: int) -> str:
    return (
        f"level{level}"
        if level
        else f"transform(level0, vote -> {_counter_struct_sql(['vote'], max_level)})"
    )


def _sum_chunk_pairs(level: int, max_level: int) -> Column:
    """Sum adjacent pairs of chunks at ``level`` to build the counters of the next level."""
    chunks_col = f"level{level}"
    even_chunks, odd_chunks = (
        f"transform(sequence({parity}, size({chunks_col}) - 2 + {parity}, 2), at -> {chunks_col}[at])"
        for parity in (0, 1)
    )
    left, right = (
        [f"{operand}.p{index}" for index in range(level + 1)] if level else [operand]
        for operand in ("one", "other")
    )
    sums_sql = f"zip_with({even_chunks}, {odd_chunks}, (one, other) -> {_counter_struct_sql(_add_counters_sql(left, right), max_level)})"
    return F.expr(f"IF(size({chunks_col}) > 1, {sums_sql}, array())")


def _with_majority_fingerprint(windows: DataFrame, num_planes: int) -> DataFrame:
    """Add the ``fingerprint``: the bits that are set in over half of a window's word hashes."""

    def add_columns(prefix: str, exprs: Sequence[str]) -> list[str]:
        nonlocal windows
        columns = {f"{prefix}{index}": F.expr(expr) for index, expr in enumerate(exprs)}
        windows = windows.withColumns(columns)
        return list(columns)

    chunks = add_columns(
        "chunk",
        [f"IF({offset} < chunks, votes[at + {offset}], NULL)" for offset in range(4)],
    )
    first, second, third, fourth = (
        add_columns(
            f"{chunk}_",
            [f"coalesce({chunk}.p{index}, 0L)" for index in range(num_planes)],
        )
        for chunk in chunks
    )
    partial_sums = add_columns("front", _add_counters_sql(first, second)), add_columns(
        "back", _add_counters_sql(third, fourth)
    )
    total = add_columns("total", _add_counters_sql(*partial_sums))
    # Adding the complement of half the word count sets the final carry only if the total is larger.
    (threshold,) = add_columns(
        "half", ["bigint(shiftright(shiftleft(chunks, level), 1))"]
    )
    complement_exprs = [
        f"~shiftright(shiftleft({threshold}, {63 - bit}), 63)"
        for bit in range(len(total))
    ]
    complement = add_columns("complement", complement_exprs)
    return windows.withColumn(
        "fingerprint", F.expr(_add_counters_sql(total, complement)[-1])
    )
