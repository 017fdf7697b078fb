"""Language identification using the cross-parsing entropy estimate of Ziv and Merhav (1993).

Each text is greedily parsed into the longest phrases found in a language's sample. The phrase count
times log2 of the sample size estimates the encoding cost in bits. The language with the lowest cost
is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.arrays import SLICE_BYTES, iter_slices, unpack
from quoteflow.llm.automata import Blocks, SuffixAutomaton
from quoteflow.llm.tables import wrap_rows, unwrap_rows, sanitize_text

UNDETERMINED = "und"

# The model is collected and broadcast, at about 2 MB per language with the default sample size.
MAX_LANGUAGES = 256

_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, mean_match DOUBLE"


@dataclass
class LanguageProfile:
    """A language label and the suffix automaton built from ``sample_bytes`` of its training text."""

    name: str
    sample_bytes: int
    automaton: SuffixAutomaton


def fit_languages(
    labelled_docs: DataFrame,
    passages: int = 256,
    passage_chars: int = 256,
    max_languages: int = MAX_LANGUAGES,
) -> list[LanguageProfile]:
    """Build a suffix automaton for each value of ``lang``, from a bounded sample of ``text``.

    A language's sample is one passage of ``passage_chars`` from each of at most ``passages``
    texts. Texts and passages are selected by text hash, so the sample is independent of ids,
    duplicates and row order. Rows with no label or no letters are ignored. Raises ``ValueError``
    if there are more than ``max_languages`` labels.
    """
    text_hash = F.xxhash64("text")
    max_offset = F.greatest(F.length("text") - passage_chars, F.lit(0))
    passage = F.substr(
        "text", F.pmod(F.xxhash64(text_hash), max_offset + 1) + 1, F.lit(passage_chars)
    )
    samples = (
        labelled_docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select(
            F.col("lang").cast("string"),
            text_hash.alias("key"),
            sanitize_text(passage).alias("text"),
        )
        .groupBy("lang", F.pmod("key", F.lit(passages)))
        .agg(F.min(F.struct("key", "text")).alias("passage"))
        .groupBy("lang")
        .agg(
            F.array_join(F.sort_array(F.collect_list("passage"))["text"], " ").alias(
                "text"
            )
        )
    )
    automata = samples.mapInArrow(
        _build_automata, "lang STRING, sample_bytes BIGINT, edges BINARY"
    )
    rows = automata.orderBy("lang").limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    return [
        LanguageProfile(
            name, size, SuffixAutomaton(np.frombuffer(edges, np.int32).reshape(-1, 3))
        )
        for name, size, edges in rows
    ]


def predict_languages(docs: DataFrame, languages: list[LanguageProfile]) -> DataFrame:
    """Return ``doc_id, lang_pred, score, mean_match`` for each row, based only on its full text.

    ``score`` is the prediction's normalized confidence, between 0 and 1, and ``mean_match`` is its
    mean phrase length in bytes. Ties resolve to the first language. A text that is null or has no
    letters gets ``und`` with both metrics zero, as does every text if ``languages`` is empty.
    Duplicate rows and null ids are kept, other columns are ignored, and empty input produces empty
    output.
    """
    prediction = _prediction_column(docs.sparkSession, languages)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def filter_by_language_confidence(
    docs: DataFrame,
    languages: list[LanguageProfile],
    min_score: float = 0.5,
    min_match: float = 1.25,
) -> DataFrame:
    """Return the rows of ``docs`` that ``predict_languages`` classifies confidently, unchanged.

    A row is dropped if its prediction is ``und``, its score is below ``min_score``, or its mean
    phrase length is below ``min_match``, as happens for a script that appears in no sample.
    """
    rows = wrap_rows(docs, found=_prediction_column(docs.sparkSession, languages))
    prediction = F.col("found")
    is_confident = (prediction["score"] >= min_score) & (
        prediction["mean_match"] >= min_match
    )
    return unwrap_rows(
        rows.filter(is_confident & (prediction["lang_pred"] != UNDETERMINED))
    )


def _prediction_column(spark: SparkSession, languages: list[LanguageProfile]) -> Column:
    # Broadcast tuples: broadcasts use standard pickle, so our own classes would require this
    # package on the executors.
    broadcast_profiles = spark.sparkContext.broadcast(
        [
            (language.name, language.sample_bytes, language.automaton.edges)
            for language in languages
        ]
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        profiles = [
            LanguageProfile(name, size, SuffixAutomaton(edges))
            for name, size, edges in broadcast_profiles.value
        ]
        for texts in batches:
            for batch_slice in iter_slices(texts, 2 * SLICE_BYTES):
                yield _predict_batch(texts[batch_slice], profiles)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it inside a filter.
    return predict.asNondeterministic()(sanitize_text())


def _predict_batch(texts: pa.Array, languages: list[LanguageProfile]) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, dtype=object)
    scores = np.zeros(len(texts))
    mean_match_lengths = np.zeros(len(texts))
    valid_indices = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
    if languages and len(valid_indices):
        data, sizes = _normalize_to_bytes(texts.take(valid_indices))
        blocks = Blocks.of(data, sizes)
        phrase_counts = np.array(
            [language.automaton.phrases(blocks) for language in languages]
        )
        bits = phrase_counts * np.array(
            [[_phrase_bits(language)] for language in languages]
        )
        best_indices = bits.argmin(axis=0)
        labels[valid_indices] = np.array(
            [language.name for language in languages], object
        )[best_indices]
        # The noise in the estimate grows with the square root of the text length.
        scores[valid_indices] = 1 / np.exp2(
            (bits.min(axis=0) - bits) / np.sqrt(sizes)
        ).sum(axis=0)
        mean_match_lengths[valid_indices] = (
            sizes / phrase_counts[best_indices, np.arange(len(best_indices))]
        )
    columns = [
        pa.array(labels, pa.string()),
        pa.array(scores),
        pa.array(mean_match_lengths),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "mean_match"])


def _phrase_bits(language: LanguageProfile) -> float:
    """Return the bits needed to encode an offset into the sample, at least 8 (one literal byte)."""
    return max(np.log2(language.sample_bytes), 8.0)


def _normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased bytes and byte lengths of non-empty texts.

    Each run of non-letter ASCII is collapsed to one space, or dropped at the start of a text.
    """
    data, bounds = unpack(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[bounds[:-1]] = is_letter[bounds[:-1]]
    sizes = np.diff(bounds - np.searchsorted(np.flatnonzero(~keep_mask), bounds))
    return np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask], sizes


def _build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch[i : i + 1]
            sample, sizes = _normalize_to_bytes(row["text"])
            edges = SuffixAutomaton.of(sample.tobytes()).edges.tobytes()
            yield pa.record_batch(
                {"lang": row["lang"], "sample_bytes": sizes, "edges": [edges]}
            )
