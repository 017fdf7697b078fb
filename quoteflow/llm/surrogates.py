"""Keyed pseudonymization of PII that preserves entity type, script, gender and format."""

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.llm.entities import (
    FAMILY_NAME,
    GIVEN_NAME,
    GivenNames,
    canonicalize_mention,
    is_numeric_kind,
)
from quoteflow.llm.tables import let

# Groups of interchangeable lowercase characters: digits, and each script's vowels and consonants.
# An unlisted letter is replaced from its own 16-code-point row of the Unicode table.
_ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêíîóôöúü",
    "çñšž",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

# Suffixes to preserve: gendered family name endings and an email address's top-level domain.
_GENDERED_ENDING = r"(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|ov[aá]|sk[ia]|[οηα]ς|ου)$"
_TOP_LEVEL_DOMAIN = r"\.[^.]+$"

# From this attempt on, each retry relaxes the format further to avoid repeated collisions.
_COLLISION_FALLBACK_ATTEMPT = 6


class Surrogates:
    """Generates surrogates using HMAC-SHA256. They cannot be recomputed without ``secret``."""

    def __init__(self, secret: bytes, given_names: GivenNames):
        if not secret:
            raise ValueError("Surrogates need a secret")
        self._key = hashlib.sha256(secret).digest().ljust(64, b"\0")
        self._successors = _build_name_permutation(secret, given_names)

    def propose(self, kind: Column, value: Column, attempt: Column) -> Column:
        """Return the ``attempt``-th candidate surrogate for ``value``, both in canonical form."""

        def build_candidate(seed: Column) -> Column:
            pad_length = F.greatest(attempt - _COLLISION_FALLBACK_ATTEMPT + 1, F.lit(0))
            padded = F.concat(
                F.left(value, F.lit(1)),
                F.repeat(F.lit("a"), pad_length),
                _drop_first_char(value),
            )
            return (
                F.when(kind == GIVEN_NAME, self._given_name(value))
                .when(
                    kind == FAMILY_NAME, _scramble_stem(padded, _GENDERED_ENDING, seed)
                )
                .when(kind == "email", _scramble_stem(padded, _TOP_LEVEL_DOMAIN, seed))
                .when(kind == "ip", _surrogate_ipv4(value, seed, pad_length > 0))
                .when(kind == "card", _surrogate_card_number(value, seed))
                .when(kind == "iban", _surrogate_iban(value, seed))
                .otherwise(
                    _scramble_text(
                        F.concat(value, F.repeat(F.lit("0"), pad_length)), seed
                    )
                )
            )

        return let(self._hmac(F.concat_ws("\n", kind, value, attempt)), build_candidate)

    def _hmac(self, message: Column) -> Column:
        inner_key, outer_key = (
            F.lit(bytes(byte ^ pad for byte in self._key)) for pad in (0x36, 0x5C)
        )
        digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        return F.sha2(F.concat(outer_key, digest), 256)

    def _given_name(self, name: Column) -> Column:
        names, successors = (
            F.split(F.lit(" ".join(name_list)), " ")
            for name_list in (self._successors, self._successors.values())
        )
        return F.get(successors, (F.array_position(names, name) - 1).cast("int"))


def match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the case, grouping and country code of ``mention`` to a canonical ``surrogate``."""
    num_digits = F.length(canonicalize_mention(mention, kind))

    def replace_digit(char: Column, index: Column) -> Column:
        position = num_digits - F.regexp_count(
            F.substr(mention, index + 2), F.lit(r"\d")
        )
        is_replaced = char.between("0", "9") & (position > 0)
        return F.when(is_replaced, F.substr(surrogate, position, F.lit(1))).otherwise(
            char
        )

    def replace_non_space(char: Column, index: Column) -> Column:
        position = F.length(F.replace(F.left(mention, index + 1), F.lit(" ")))
        return F.when(char == " ", " ").otherwise(
            F.substr(surrogate, position, F.lit(1))
        )

    formatted_iban = F.array_join(
        F.transform(F.split(mention, ""), replace_non_space), ""
    )
    formatted_number = F.array_join(
        F.transform(F.split(mention, ""), replace_digit), ""
    )
    extra_digits = F.substr(surrogate, num_digits + 1)
    return (
        F.when(is_numeric_kind(kind), F.concat(formatted_number, extra_digits))
        .when(kind == "iban", formatted_iban)
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(surrogate)
    )


def _build_name_permutation(secret: bytes, given_names: GivenNames) -> dict[str, str]:
    """Build a keyed cyclic permutation of each name group, so that no name maps to itself."""
    successors: dict[str, str] = {}
    for group in given_names.values():
        cycle = sorted(
            set(group), key=lambda name: hmac.digest(secret, name.encode(), "sha256")
        )
        if (
            len(cycle) < 2
            or successors.keys() & cycle
            or not all(map(str.isalpha, cycle))
        ):
            raise ValueError(
                "Each group needs two or more one-word names that no other group has"
            )
        successors.update(zip(cycle, [*cycle[1:], cycle[0]], strict=True))
    return successors


def _drop_first_char(text: Column) -> Column:
    return F.substr(text, F.lit(2))


def _seeded_index(seed: Column, position: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, position), F.lit(num_choices)).cast("int")


def _scramble_text(text: Column, seed: Column) -> Column:
    """Replace each letter and digit with one of the same alphabet and case."""

    def replace_char(char: Column, index: Column) -> Column:
        lower = F.lower(char)
        alphabet = F.get(
            F.filter(F.lit(list(_ALPHABETS)), lambda chars: chars.contains(lower)), 0
        )
        alphabet_char = F.substr(
            alphabet, _seeded_index(seed, index, F.length(alphabet)) + 1, F.lit(1)
        )
        fallback_char = F.when(
            char.rlike(r"\p{L}"), _nearby_letter(lower, _seeded_index(seed, index, 16))
        )
        replacement = F.coalesce(alphabet_char, fallback_char, lower)
        return F.when(char == lower, replacement).otherwise(
            F.left(F.upper(replacement), F.lit(1))
        )

    return F.array_join(F.transform(F.split(text, ""), replace_char), "")


def _nearby_letter(letter: Column, low_nibble: Column) -> Column:
    """Replace the code point's low four bits and lowercase it. Return null if not a letter."""
    encoded = F.hex(letter)
    candidate = F.unhex(
        F.concat(F.left(encoded, F.length(encoded) - 1), F.hex(low_nibble))
    )
    return F.when(
        candidate.cast("string").rlike(r"\p{L}"), F.lower(candidate.cast("string"))
    )


def _scramble_stem(text: Column, suffix_pattern: str, seed: Column) -> Column:
    stem = F.regexp_replace(text, suffix_pattern, "")
    return F.concat(
        _scramble_text(stem, seed), F.regexp_extract(text, suffix_pattern, 0)
    )


def _surrogate_ipv4(address: Column, seed: Column, allow_any_width: Column) -> Column:
    """Generate a valid IPv4 address, preserving octet digit counts unless ``allow_any_width``."""

    def replace_octet(octet: Column, index: Column) -> Column:
        return (
            F.when(allow_any_width, _seeded_index(seed, index, 256))
            .when(F.length(octet) == 1, _seeded_index(seed, index, 9) + 1)
            .when(F.length(octet) == 2, _seeded_index(seed, index, 90) + 10)
            .otherwise(_seeded_index(seed, index, 155) + 100)
            .cast("string")
        )

    return F.array_join(F.transform(F.split(address, r"\."), replace_octet), ".")


def _surrogate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same network digit and Luhn validity as the original."""
    middle_digits = F.substr(number, F.lit(2), F.length(number) - 2)
    return let(
        F.concat(F.left(number, F.lit(1)), _scramble_text(middle_digits, seed)),
        lambda payload: F.concat(
            payload,
            F.pmod(_luhn_sum(number) - _luhn_sum(F.concat(payload, F.lit("0"))), 10),
        ),
    )


def _surrogate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and checksum validity as the original."""
    country = F.left(iban, F.lit(2))
    bban = F.substr(iban, F.lit(5))
    target_remainder = _modulo_97(F.concat(bban, F.left(iban, F.lit(4))))

    def build_iban(new_bban: Column) -> Column:
        check_digits = (
            F.pmod(
                target_remainder - _modulo_97(F.concat(new_bban, country, F.lit("02"))),
                97,
            )
            + 2
        )
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), new_bban)

    return let(_scramble_text(bban, seed), build_iban)


def _modulo_97(text: Column) -> Column:
    """Compute the ISO 7064 mod-97 remainder, mapping letters to the values 10 to 35."""
    values = F.transform(
        F.split(text, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )


def _luhn_sum(number: Column) -> Column:
    def weight_digit(char: Column, index: Column) -> Column:
        doubled = F.translate(char, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(char).cast("int")

    digits = F.transform(F.split(F.reverse(number), ""), weight_digit)
    return F.aggregate(digits, F.lit(0), lambda acc, digit: acc + digit)
