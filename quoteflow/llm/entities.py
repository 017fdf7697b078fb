"""Detect PII with regular expressions and canonicalize mentions of the same entity."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

GivenNames = Mapping[str, Sequence[str]]

# Common given names by script and gender. Replacement names always come from the same group.
GIVEN_NAMES: GivenNames = {
    "latin female": (
        "Alice Ana Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima "
        "Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie "
        "Mary Monika Nathalie Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    "latin male": (
        "Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans "
        "Jacques James Javier John José Joseph Juan Jürgen Klaus Luca Luis Manuel Matthew Michael "
        "Miguel Mohammed Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Thomas William"
    ).split(),
    "cyrillic female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "cyrillic male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
    "greek female": "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    "greek male": "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics that mark the following capitalised words as a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra".split()

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

# Countries whose IBANs contain only digits after the bank code.
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE LU NL PL PT SE".split()

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMBER_BOUNDARY = r"(?![\p{L}\d]|[.-]\d)"

# If two patterns match at the same position, the earlier one takes precedence.
IDENTIFIER_PATTERNS = {
    "email": r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "iban": (
        rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(_IBAN_COUNTRIES)})\d\d ?[A-Z\d]{{4}}"
        r"(?: ?\d{4}){2,5}(?: ?\d{1,3})?" + _NUMBER_BOUNDARY
    ),
    "national_id": rf"\d{{3}}-\d\d-\d{{4}}{_NUMBER_BOUNDARY}",
    "card": (
        r"(?<!\d\.)(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{14,19})"
        + _NUMBER_BOUNDARY
    ),
    "phone": (
        r"(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+\d(?:[ .-]?\(?\d\)?){7,14})" + _NUMBER_BOUNDARY
    ),
}

_NAME_WORD = (
    r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?(?!\p{L})"
)
_WORD_START = r"(?<![\p{L}\d])"


def build_mention_pattern(text: Column, given_names: GivenNames) -> Column:
    """Build a regex matching identifiers and each word of the person names detected in ``text``.

    A name is detected by a leading title or known given name. Its words then also match on their
    own and in uppercase.
    """
    titles = "|".join(TITLES)
    known_names = "|".join(map(re.escape, _flatten_given_names(given_names)))
    titled_name = rf"(?<=(?<!\p{{L}})(?:{titles})\.? ){_NAME_WORD}(?: {_NAME_WORD})?"
    full_name = rf"(?:(?:{known_names or '(?!)'}) ){{1,3}}{_NAME_WORD}"
    person_pattern = (
        rf"(?=\p{{Lu}}){_WORD_START}(?!(?:{titles})\b)(?:{full_name}|{titled_name})"
    )
    names = F.regexp_extract_all(text, F.lit(person_pattern), 0)
    variants = F.transform(
        names, lambda name: F.split(F.concat_ws(" ", name, F.upper(name)), " ")
    )
    words = F.array_distinct(F.flatten(variants))
    # Sort descending so that a hyphenated name is tried before its first component.
    name_pattern = F.array_join(
        F.array_append(F.sort_array(words, asc=False), "(?!)"), "|"
    )
    identifiers = "|".join(IDENTIFIER_PATTERNS.values())
    return F.concat(
        F.lit(f"{_WORD_START}(?:{identifiers}|(?:"), name_pattern, F.lit(r")(?!\p{L}))")
    )


def classify_mention(mention: Column, given_names: GivenNames) -> Column:
    """Classify a mention as an ``IDENTIFIER_PATTERNS`` key, ``GIVEN_NAME`` or ``FAMILY_NAME``."""
    kinds = [
        F.when(mention.rlike(f"^{pattern}$"), kind)
        for kind, pattern in IDENTIFIER_PATTERNS.items()
    ]
    is_given_name = _normalize_name_case(mention).isin(
        _flatten_given_names(given_names)
    )
    return F.coalesce(*kinds, F.when(is_given_name, GIVEN_NAME).otherwise(FAMILY_NAME))


def is_numeric_kind(kind: Column) -> Column:
    """Return whether this kind of mention is identified by its digits, regardless of formatting."""
    return kind.isin("national_id", "card", "phone")


def canonicalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form shared by an entity's mentions, stripping phone country codes."""
    national_number = F.regexp_replace(mention, r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)", "")
    return (
        F.when(is_numeric_kind(kind), F.regexp_replace(national_number, r"\D", ""))
        .when(kind == "email", F.lower(mention))
        .when(kind == "iban", F.replace(mention, F.lit(" ")))
        .otherwise(_normalize_name_case(mention))
    )


def _normalize_name_case(mention: Column) -> Column:
    """Convert an all-uppercase name to title case, leaving other names unchanged."""
    parts = F.transform(
        F.split(mention, "(?<=[-'’]|^MC)"), lambda part: F.initcap(part)
    )
    return F.when(mention == F.upper(mention), F.array_join(parts, "")).otherwise(
        mention
    )


def _flatten_given_names(given_names: GivenNames) -> list[str]:
    return [name for group in given_names.values() for name in group]
