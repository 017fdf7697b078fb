"""Extract source code and configuration assignments from arbitrary text.

One tolerant lexer covers ``=``, ``:=``, ``=>`` and ``:`` with plain, quoted, typed or subscripted
targets, command-line options, ``#define``, ``ENV``, XML elements, YAML blocks, ``name``/``value``
pairs, and calls that set a property or supply a setting's default. Surrounding prose is skipped.
Comments are parsed like code, since they can leak secrets too.
"""

import re
from dataclasses import dataclass, field

_NAME = r"[A-Za-z_][\w.-]*+"
_TEXT_TYPE = r"(?:\w++\[|&)?(?:[Ss]tring|(?:SecretS|s)tr|bytes|Final)[\]?]?"
_KEY_VALUE_CALL = (
    r"(?i:(?:get|set|put|add)(?:env|default|_?property|_?header)?|define|fetch|option)"
)

# Maximum backtrack when a value is a call. It is rescanned since it may be an assignment too.
_MAX_CALL_CHARS = 64

_TARGET = re.compile(
    rf"""
      (?<![\w.$-]) (?:\$|--?)? (?P<name>{_NAME}) ["']? \]?
      (?: [ \t]*+ : [ \t]*+ {_TEXT_TYPE} (?=[ \t]++=) | [ \t]++ string \b | \[\] )?
      [ \t]*+ (?: := | => | =(?!=) | :(?!//|:) ) [ \t]*+
    | (?: \#define | \bENV ) [ \t]++ (?P<macro>{_NAME}) [ \t]++ (?![=:])
    | (?<!\S) -- (?P<option>{_NAME}) [ \t]++ (?!-)
    | \b {_KEY_VALUE_CALL} \( \s*+ ["'] (?P<argument>{_NAME}) ["'] \s*+ , \s*+
    | \b (?: set | with ) (?P<property>[A-Z_]\w*+) \( \s*+
    | < (?P<element>{_NAME}) > (?=[^<>\s]++</)
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
    (?:\(\s*+)?
    (?: [bfru]{0,2}
        (?: "{3} (?P<long_double>(?:[^"]|"(?!""))*+) "{3}
          | '{3} (?P<long_single>(?:[^']|'(?!''))*+) '{3}
          | " (?P<double>(?:[^"\\\n]|\\.)*+) "
          | ' (?P<single>(?:[^'\\\n]|\\.)*+) '
          | ` (?P<template>[^`\n]*+) ` )
      | (?<=:[ ]) [|>][+-]? \r?\n (?P<indent>[ \t]++)
        (?P<block> [^\r\n:]++ (?!:) (?: \r?\n (?P=indent) [^\r\n:]++ (?!:) )*+ )
      | (?P<bare> (?: \$\{\w++\} | &(?!\w++=) | [^\s"'`,;&<>()\[\]{}] )++ ) (?P<call>[(\[])? )
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+(?:\+|\.\.?|\|\|)\s*+|[ \t]++(?=["'])""")
_INTERPOLATION = re.compile(r"[$#]?\{([\w.]+)\}|\$(\w+)")
_RECEIVER_PREFIX = re.compile(r"^(?:self|this|cls)\.")


@dataclass
class Assignment:
    """An assignment whose value concatenates ``literals`` (text spans) and earlier assignments."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)
    quoted: bool = False


def parse_assignments(text: str) -> list[Assignment]:
    """Return all assignments in order. A referenced name resolves to its latest assignment."""
    assignments: list[Assignment] = []
    index_by_name: dict[str, int] = {}
    position = 0
    while target := _TARGET.search(text, position):
        assignment = Assignment(_RECEIVER_PREFIX.sub("", target[target.lastgroup]))
        position = _parse_value(text, target.end(), index_by_name, assignment)
        if assignment.name.lower() == "value" and assignments:
            previous = assignments[-1]
            if previous.name.lower() in ("name", "key") and len(previous.literals) == 1:
                assignment.name = text[slice(*assignments[-1].literals.pop())]
        index_by_name[assignment.name] = len(assignments)
        assignments.append(assignment)
    return assignments


def _parse_value(
    text: str, start: int, index_by_name: dict[str, int], assignment: Assignment
) -> int:
    """Parse the terms at ``start`` into ``assignment`` and return the offset to resume from."""
    position = start
    while term := _TERM.match(text, position):
        if term["call"]:
            return max(term.start("bare"), term.end() - _MAX_CALL_CHARS)
        kind = term.lastgroup
        if (
            kind == "bare"
            and (name := _RECEIVER_PREFIX.sub("", term[kind])) in index_by_name
        ):
            assignment.sources.append(index_by_name[name])
        elif kind == "bare" and _is_next_target(text, *term.span(kind)):
            return term.start(kind)
        else:
            assignment.quoted |= kind != "bare"
            _parse_literal(text, *term.span(kind), index_by_name, assignment)
        concat_match = _CONCAT_OPERATOR.match(text, term.end())
        if not concat_match:
            # Rescan strings, which may contain nested assignments (e.g. a connection string).
            return term.end() if kind == "bare" else term.start(kind)
        position = concat_match.end()
    return position


def _is_next_target(text: str, start: int, end: int) -> bool:
    """Check whether an entire unquoted token is itself a target, as in ``Example: pin = 1234``."""
    target = _TARGET.match(text, start)
    # Treat a trailing equals sign as Base64 padding unless a quotation mark follows it.
    has_base64_padding = text[end - 1] == "=" and not text.startswith(('"', "'"), end)
    return bool(target) and target.end() >= end and not has_base64_padding


def _parse_literal(
    text: str,
    start: int,
    end: int,
    index_by_name: dict[str, int],
    assignment: Assignment,
) -> None:
    """Split a literal into text spans and interpolated references to earlier assignments."""
    for placeholder in _INTERPOLATION.finditer(text, start, end):
        if (
            name := _RECEIVER_PREFIX.sub("", placeholder[placeholder.lastindex])
        ) in index_by_name:
            if placeholder.start() > start:
                assignment.literals.append((start, placeholder.start()))
            assignment.sources.append(index_by_name[name])
            start = placeholder.end()
    if end > start:
        assignment.literals.append((start, end))
