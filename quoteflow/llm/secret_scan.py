"""Detect and redact credentials, using regex patterns and the names they are assigned to."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quoteflow.llm.assignments import parse_assignments
from quoteflow.llm.tables import wrap_rows, unwrap_with_text, sanitize_text

# Detected by regex alone, with a score of 1.
PATTERN_KINDS = ("assign", "access", "hex")

# Assigned to a sensitive name, directly or through other names.
LEXED_KINDS = ("literal", "propagated")

MIN_SCORE = 0.5
REDACTED = "[REDACTED]"

# For each of PATTERN_KINDS: a regex whose last group is the secret, and the minimum secret length.
_PATTERNS = (
    (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    (re.compile(r"([0-9a-f]{24,})"), 24),
)

# Any text with a detectable secret matches this, so the rest skip conversion to Python objects.
_PREFILTER_PATTERN = r"[:=]|</|\w\(|--\w|#define|ENV|AKIA|[0-9a-f]{24}"

# How strongly a word, or two adjacent words, in an assignment target indicate a credential.
_SENSITIVE_WORDS = {
    **dict.fromkeys(
        ("password", "passwd", "passphrase", "secret", "apikey", "privatekey"), 1.0
    ),
    **dict.fromkeys(
        ("pwd", "token", "credential", "credentials", "authorization"), 0.9
    ),
    **dict.fromkeys(
        ("accesskey", "accountkey", "signingkey", "encryptionkey", "masterkey"), 0.9
    ),
    **dict.fromkeys(("pass", "pw", "auth", "bearer"), 0.75),
    **dict.fromkeys(("key", "salt"), 0.55),
}

# Name suffixes that indicate metadata about a credential rather than the credential itself.
_METADATA_WORDS = frozenset(
    "algorithm count dir endpoint env field file format header hint id label length limit method "
    "mode name path policy prompt size timeout ttl type uri url user username".split()
)

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(.)\1*|<.*>|\[.*\]|\$?\{.*\}|%\(?\w+\)?[%s]|\$[a-z_]\w*|[a-z_]+(\.[a-z_]+)+"
    r"|(none|null|nil|true|false|undefined|string|required|optional|example|placeholder|redacted)"
    r"|(your|enter|insert|change|replace)([ _-].*|me)",
    re.IGNORECASE,
)
_SPANS_SCHEMA = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, name: STRING, score: DOUBLE, "
    "match_start: BIGINT>>"
)


class Span(NamedTuple):
    """A secret at code points ``[start, end)``. ``name`` is the assignment target that flagged it.

    The whole match begins at ``match_start``: at the name for ``assign``, otherwise at ``start``.
    """

    kind: str
    start: int
    end: int
    name: str | None
    score: float
    match_start: int


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Scan each row's full text and return ``doc_id, spans``, with spans sorted by start and kind.

    Spans never contain the secret itself. A null or empty text has none. Duplicate rows and null
    ids are kept, other columns are ignored, and empty input gives empty output. There is no
    shuffle, and the cost is linear in the text length.
    """
    spans = _apply_with_prefilter(
        lambda text: find_secrets(text, min_score), [], _SPANS_SCHEMA
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``docs`` with each run of overlapping secrets replaced by ``[REDACTED]``.

    All rows and columns are kept. ``n_chars``, if present, is updated when the text changes.
    Rows without a secret, including those with null text, are unchanged.
    """
    redacted_text = _apply_with_prefilter(
        lambda text: _redact(text, min_score), None, "STRING"
    )
    return unwrap_with_text(wrap_rows(docs, redacted=redacted_text), F.col("redacted"))


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the secret spans in ``text``, skipping lexer spans that duplicate a regex match."""
    spans = [
        Span(
            kind,
            *match.span(pattern.groups),
            name=match[1] if pattern.groups > 1 else None,
            score=1.0,
            match_start=match.start(),
        )
        for kind, (pattern, min_length) in zip(PATTERN_KINDS, _PATTERNS, strict=True)
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    matched_ranges = {(span.start, span.end) for span in spans}
    spans += [
        span
        for span in _score_literals(text)
        if span.score >= min_score and (span.start, span.end) not in matched_ranges
    ]
    return sorted(spans, key=lambda span: span.start)


def _score_literals(text: str) -> Iterator[Span]:
    """Propagate values forwards through assignments, then scores backwards to their literals."""
    assignments = parse_assignments(text)
    values: list[_Value] = []
    scored_targets: list[tuple[float, int]] = []
    for index, assignment in enumerate(assignments):
        assignment.literals = [
            span
            for span in assignment.literals
            if not _PLACEHOLDER.fullmatch(text, *span)
        ]
        literal_text = "".join(text[start:end] for start, end in assignment.literals)
        value = _Value.of(literal_text, assignment.quoted)
        for source in assignment.sources:
            value = value.joined(values[source])
        values.append(value)
        scored_targets.append(
            (_sensitivity_score(assignment.name) * value.plausibility(), index)
        )
    for index, assignment in reversed(list(enumerate(assignments))):
        score, target = scored_targets[index]
        for source in assignment.sources:
            if score > scored_targets[source][0]:
                scored_targets[source] = scored_targets[index]
        if score:
            kind = LEXED_KINDS[target != index]
            for start, end in assignment.literals:
                yield Span(
                    kind, start, end, assignments[target].name, round(score, 3), start
                )


class _Value(NamedTuple):
    """The features used to score a constant. Unlike its text, they cannot grow exponentially."""

    length: int
    traits: frozenset[str]

    @classmethod
    def of(cls, literal: str, quoted: bool) -> "_Value":
        patterns = {
            "lower": "[a-z]",
            "upper": "[A-Z]",
            "digit": r"\d",
            "sign": r"[^\w\s]",
            " ": r"\s",
        }
        traits = {
            trait for trait, pattern in patterns.items() if re.search(pattern, literal)
        }
        return cls(len(literal), frozenset(traits | ({"quoted"} if quoted else set())))

    def joined(self, other: "_Value") -> "_Value":
        return _Value(
            min(self.length + other.length, 1 << 30), self.traits | other.traits
        )

    def plausibility(self) -> float:
        """Score from 0 (a short value) to 1 (a long, quoted mix of letters, digits and symbols)."""
        if self.length < 6:
            return 0.0
        variety = len(self.traits & {"digit", "sign"}) + (
            {"lower", "upper"} <= self.traits
        )
        if not self.traits & {"quoted", "digit"}:
            # An unquoted word after a colon is usually prose.
            return 0.35 + 0.05 * variety + 0.15 * (self.length >= 16)
        strength = 0.6 + 0.1 * variety + 0.2 * (self.length >= 16)
        return min(strength, 1.0) * (0.65 if " " in self.traits else 1.0)


def _sensitivity_score(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _METADATA_WORDS:
        return 0.0
    terms = [*words, *map("".join, pairwise(words))]
    return max(_SENSITIVE_WORDS.get(term, 0.0) for term in terms)


def _redact(text: str, min_score: float) -> str | None:
    parts, position = [], 0
    for span in find_secrets(text, min_score):
        if span.start >= position:
            parts += [text[position : span.start], REDACTED]
        position = max(position, span.end)
    return "".join([*parts, text[position:]]) if parts else None


def _apply_with_prefilter(
    func: Callable[[str], Any], default: Any, return_type: str
) -> Column:
    """Apply ``func`` to each text that could contain a secret, and use ``default`` for the rest."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = [default] * len(texts)
        for index in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ):
            results[index] = func(texts[index].as_py())
        return pa.array(results, arrow_type)

    return process_batch(sanitize_text())
