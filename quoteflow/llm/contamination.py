"""Detect benchmark contamination in documents, using only DataFrame functions.

Each item is assigned the largest window size that fits it, and all its windows of that size are
indexed by SimHash block. Documents are fingerprinted with the same window sizes. Each pair of
windows within the Hamming radius yields a candidate passage, which is verified exactly against the
item.

An edit can push all windows of a copy beyond any useful radius, so each item also has *anchors*:
enough of its rarest shingles that no passage can reach the threshold without one. Anchors are
looked up at every word position in a document, and the surrounding passages are verified too.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.frames import materialize, with_costly_column
from quoteflow.llm.simhash import (
    WINDOW_SHAPES,
    block_flip_masks,
    block_keys,
    select_window_shape,
    fingerprint_windows,
)
from quoteflow.llm.tables import wrap_rows, unwrap_rows
from quoteflow.operators.joins import Lookup

# Allow for floating-point error when comparing summed weights with the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages to benchmark items.

    A passage matches if it contains at least ``threshold`` of the total weight of the item's
    distinct ``width``-word shingles. Shingles are weighted by inverse item frequency, so a template
    shared by many items does not cause false positives. A passage is as long as the item, plus an
    eighth on each side. ``radius`` is the maximum Hamming distance between candidate windows; it
    does not affect which documents match.

    An index of up to ``broadcast_rows`` rows, at about 100 bytes each, is broadcast. A larger one
    gives the same result, but the join shuffles every window of every document.
    """

    radius: int = 7
    width: int = 5
    threshold: float = 0.8
    broadcast_rows: int = 4_000_000

    def __post_init__(self):
        if self.radius < 0 or self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Expected radius >= 0, width >= 1 and a threshold above 0, up to 1"
            )


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id, item_id, similarity, start_word, distance`` for each document-item match.

    ``benchmark_df`` must have ``item_id`` and ``text``. Each row describes the best passage, with
    ties going to the first. ``start_word`` is the position of its first shared shingle.
    ``distance`` is the Hamming distance between the nearest windows, or null if the passage was
    found only through an anchor. Words are runs of letters and digits, ignoring case and
    punctuation. An item is detected whenever a passage reaches the threshold, edited or not,
    anywhere in a text of any length.

    An item shorter than a shingle matches where all its words appear consecutively. Texts and items
    with no words never match.
    Rows with the same id, including null, are grouped and reported once. Other columns are ignored.
    If either input is empty, the result is empty.
    """
    is_anchor_only = F.col("distance").isNull()
    best = F.min(
        F.struct(
            -F.col("similarity"), is_anchor_only, "distance", "start_word", "similarity"
        )
    )
    return (
        _find_verified_passages(docs_df, benchmark_df, config)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select(
            "doc_id", "item_id", "best.similarity", "best.start_word", "best.distance"
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose own text has a ``find_contamination`` match, leaving the rest unchanged."""
    contaminated = Lookup(
        _find_verified_passages(docs_df, benchmark_df, config)
        .select("text_key")
        .distinct()
    )
    wrapped_df = wrap_rows(docs_df, text_key=F.xxhash64("text"), doc_id=F.col("doc_id"))
    return unwrap_rows(
        contaminated.join_to(wrapped_df, ["text_key"], "doc_id", "left_anti")
    )


def tokenize_words(text: Column | str) -> Column:
    word_pattern = F.lit(r"[\p{L}\p{M}\p{N}]+")
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), word_pattern, 0)


def _find_verified_passages(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    texts_df = docs_df.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    items_df = materialize(
        benchmark_df.select("item_id", tokenize_words("text").alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumn("item_key", F.xxhash64("words"))
    )
    distinct_items_df = items_df.select("item_key", "words").distinct()
    shingle_lookup = Lookup(
        _weighted_shingles(distinct_items_df, config.width), weight=F.col("n_shingles")
    )
    indexable_df = distinct_items_df.filter(
        F.size("words") >= max(config.width, WINDOW_SHAPES[0].reach)
    )
    candidates_df = _find_simhash_candidates(
        texts_df, indexable_df, config
    ).unionByName(_find_anchor_candidates(texts_df, shingle_lookup.rows, config))
    width = _shingle_width(config)
    spans_df = shingle_lookup.select("item_key", "classes", "full_weight").join_to(
        with_costly_column(
            _extract_candidate_spans(texts_df, candidates_df),
            "passage",
            _shingles(F.col("passage"), width),
        ),
        ["item_key"],
        "doc_id",
    )
    # Prune spans below the threshold first, since none of their passages can reach it.
    passages_df = _enumerate_passages(
        _filter_by_similarity(spans_df, config.threshold), width
    )
    matches_df = (
        _filter_by_similarity(passages_df, config.threshold)
        .withColumn(
            "start_word", F.col("passage_start") + _first_match_offset(F.col("passage"))
        )
        .drop("passage", "classes")
    )
    return Lookup(items_df.select("item_key", "item_id")).join_to(
        matches_df, ["item_key"], "doc_id"
    )


def _filter_by_similarity(passages_df: DataFrame, threshold: float) -> DataFrame:
    """Add ``similarity``, the item's weight fraction in ``passage``, and apply ``threshold``."""
    matched_weight = F.aggregate(
        "classes",
        F.lit(0.0),
        lambda acc, weight_class: acc
        + weight_class["weight"]
        * F.size(F.array_intersect(weight_class["shingles"], "passage")),
    )
    scored_df = with_costly_column(
        passages_df, "similarity", matched_weight / F.col("full_weight")
    )
    return scored_df.filter(F.col("similarity") >= threshold - _ROUNDING_TOLERANCE)


def _first_match_offset(shingles: Column) -> Column:
    """Return the zero-based index of the first shingle that also occurs in the item."""
    shared_shingles = F.array_intersect(shingles, F.flatten("classes.shingles"))
    return F.array_position(shingles, F.get(shared_shingles, 0)) - 1


def _shingle_width(config: MatchConfig) -> Column:
    """Cap the shingle width at the item length, so a short item forms a single shingle."""
    return F.least("n_words", F.lit(config.width))


def _margin_words() -> Column:
    """Return the margin on each side of an item that allows for inserted or deleted words."""
    return F.ceil(F.col("n_words") / 8).cast("int")


def _passage_length() -> Column:
    return F.col("n_words") + 2 * _margin_words()


def _fingerprint_item_windows(items_df: DataFrame, shapes: list[int]) -> DataFrame:
    """Fingerprint each item's windows at every word offset, since a copy may start anywhere."""
    strides = F.lit([shape.stride for shape in WINDOW_SHAPES])
    shifted_df = (
        items_df.withColumns(
            {"n_words": F.size("words"), "own": select_window_shape(F.size("words"))}
        )
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.get(strides, F.col("own")) - 1))
        )
        .withColumn("words", F.slice("words", F.col("shift") + 1, F.col("n_words")))
    )
    return (
        fingerprint_windows(shifted_df, shapes)
        .filter(F.col("shape") == F.col("own"))
        .select(
            "item_key",
            "n_words",
            "shape",
            (F.col("start") + F.col("shift")).alias("item_start"),
            F.col("fingerprint").alias("item_fingerprint"),
        )
    )


def _find_simhash_candidates(
    texts_df: DataFrame, items_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return candidate item positions from all window pairs within the Hamming radius."""
    radius = config.radius
    shape_rows = (
        items_df.select(select_window_shape(F.size("words"))).distinct().collect()
    )
    shapes = sorted(row[0] for row in shape_rows) or [0]
    index = Lookup(
        _fingerprint_item_windows(items_df, shapes)
        .withColumn("block", F.explode(block_keys("shape", "item_fingerprint")))
        .withColumn("flip", F.explode(F.lit(block_flip_masks(radius))))
        .withColumn("block", F.col("block").bitwiseXOR(F.col("flip")))
        .drop("shape", "flip"),
        config.broadcast_rows,
    )
    windows_df = fingerprint_windows(
        texts_df.select("text_key", tokenize_words("text").alias("words")), shapes
    )
    probes_df = windows_df.withColumn(
        "block", F.explode(block_keys("shape", "fingerprint"))
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    start = (F.col("start") - F.col("item_start") - _margin_words()).alias("start")
    return (
        index.join_to(probes_df, ["block"], "text_key", where=distance <= radius)
        .groupBy("text_key", "item_key", "n_words", start)
        .agg(F.min(distance).alias("distance"))
        .withColumn("length", _passage_length())
    )


def _select_anchors(weighted_df: DataFrame, threshold: float) -> DataFrame:
    """Hash each item's shingles, skipping the lowest-weight ones that sum to below the threshold."""
    preceding_weight = _total_weight(F.slice("classes", 1, F.col("class")))
    cumulative_weight = F.col("lighter") + (F.col("number") + 1) * F.col("weight")
    return (
        weighted_df.select("*", F.posexplode("classes").alias("class", "own"))
        .select(
            "item_key",
            "n_words",
            "full_weight",
            "own.*",
            preceding_weight.alias("lighter"),
        )
        .select("*", F.posexplode("shingles").alias("number", "shingle"))
        .filter(
            cumulative_weight / F.col("full_weight")
            >= threshold - 2 * _ROUNDING_TOLERANCE
        )
        .select(
            "item_key", "n_words", F.xxhash64(F.split("shingle", " ")).alias("anchor")
        )
    )


def _find_anchor_candidates(
    texts_df: DataFrame, weighted_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return candidate spans, three passages long, covering every passage with an anchor."""
    anchor_lookup = Lookup(
        _select_anchors(weighted_df, config.threshold), config.broadcast_rows
    )
    width_rows = weighted_df.select(_shingle_width(config)).distinct().collect()
    widths = sorted(row[0] for row in width_rows) or [config.width]
    max_offset = F.size("words") - F.col("width")
    shingle_hash = F.xxhash64(F.slice("words", F.col("at") + 1, F.col("width")))
    probes_df = (
        texts_df.select("text_key", tokenize_words("text").alias("words"))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn(
            "at", F.explode(F.when(max_offset >= 0, F.sequence(F.lit(0), max_offset)))
        )
        .select("text_key", "at", shingle_hash.alias("anchor"))
    )
    length = _passage_length()
    start = (F.col("at") - F.col("at") % length - length).alias("start")
    return (
        anchor_lookup.join_to(probes_df, ["anchor"], "text_key")
        .select("text_key", "item_key", "n_words", start)
        .distinct()
        .withColumns({"distance": F.lit(None).cast("int"), "length": 3 * length})
    )


def _extract_candidate_spans(
    texts_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Extract the words of each candidate span into ``passage``."""
    span = F.struct("item_key", "n_words", "start", "length", "distance")
    spans_df = candidates_df.groupBy("text_key").agg(
        F.collect_list(span).alias("places")
    )

    def extract_span(span: Column) -> Column:
        start = F.greatest(span["start"], F.lit(0))
        return F.struct(
            span["item_key"].alias("item_key"),
            span["n_words"].alias("n_words"),
            start.alias("passage_start"),
            span["distance"].alias("distance"),
            F.slice("words", start + 1, span["length"]).alias("passage"),
        )

    joined_df = Lookup(spans_df, weight=F.size("places")).join_to(
        texts_df, ["text_key"], "doc_id"
    )
    return with_costly_column(joined_df, "words", tokenize_words("text")).select(
        "doc_id", "text_key", F.inline(F.transform("places", extract_span))
    )


def _enumerate_passages(spans_df: DataFrame, width: Column) -> DataFrame:
    """List the passages between a span's first and last shared shingle. Usually one covers all."""
    shingles = F.col("passage")
    n_shingles = _passage_length() - width + 1
    max_shift = F.greatest(
        F.size(shingles) - _first_match_offset(F.reverse(shingles)) - n_shingles,
        F.lit(0),
    )
    shifts = F.sequence(F.least(_first_match_offset(shingles), max_shift), max_shift)
    return spans_df.withColumn("shift", F.explode(shifts)).withColumns(
        {
            "passage": F.slice(shingles, (F.col("shift") + 1).cast("int"), n_shingles),
            "passage_start": F.col("passage_start") + F.col("shift"),
        }
    )


def _shingles(words: Column, width: Column | int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, width), " ")
    )


def _weighted_shingles(items_df: DataFrame, width: int) -> DataFrame:
    """Weight each item's shingles by inverse item frequency and group by weight in ``classes``."""
    n_words = F.size("words").alias("n_words")
    distinct_shingles = F.array_distinct(_shingles(F.col("words"), width))
    shingles_df = items_df.select(
        "item_key", n_words, F.explode(distinct_shingles).alias("shingle")
    )
    weight = F.log1p(items_df.count() / F.count("*")).alias("weight")
    return (
        Lookup(shingles_df.groupBy("shingle").agg(weight))
        .join_to(shingles_df, ["shingle"], "item_key")
        .groupBy("item_key", "n_words", "weight")
        .agg(F.sort_array(F.collect_list("shingle")).alias("shingles"))
        .groupBy("item_key", "n_words")
        .agg(
            F.sort_array(F.collect_list(F.struct("weight", "shingles"))).alias(
                "classes"
            ),
            F.sum(F.size("shingles")).alias("n_shingles"),
        )
        .withColumn("full_weight", _total_weight(F.col("classes")))
    )


def _total_weight(weight_classes: Column) -> Column:
    return F.aggregate(
        weight_classes,
        F.lit(0.0),
        lambda acc, weight_class: acc
        + weight_class["weight"] * F.size(weight_class["shingles"]),
    )
