"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic."""

import ipaddress
import re
import unicodedata

import pytest

from quoteflow.llm import queries
from quoteflow.llm.entities import GIVEN_NAMES
from quoteflow.llm.pii import pseudonymize_pii
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, generate_text

SECRET = b"made up"

TEXTS = {
    "email": "Write to kalo.mi7@mail.example.com, or to KALO.MI7@MAIL.EXAMPLE.COM!",
    "phone": "+1 (202) 555-0147 / 202.555.0147 / +12025550147 / +49 30 5550 1234",
    "card": "4111 1111 1111 1111 / 4111111111111111 / 4111111111111112",
    "others": "192.0.2.17 / 078-05-1120",
    "names": "Anna Kalomi met Peter Kalomi. Later Dr. Terasi thanked Anna and Terasi.",
    "scripts": "Ирина Каломова / Иван Каломов / Ελένη Καλομίδου / 田中@example.jp",
    "account": "DE89 3704 0044 0532 0130 00 / DE89370400440532013000 / GB82 WEST 1234 5698 7654 32",
    "capitals": "Anna O'Kalo-Terasi / ANNA O'KALO-TERASI / Иван Каломов / ИВАН КАЛОМОВ",
    "double": "Mrs Kalo met Mrs Kalo-Terasi.",
    "far": f"{generate_text(40_000, 1)} kalo.mi7@mail.example.com",
    "clean": "Version 2.0.1 of 2025-03-14, at 3.14159265358979 or 1.2.3.4.5, by The Kalomi Group.",
}


def pseudonymize_texts(spark, texts, secret=SECRET):
    result_df = pseudonymize_pii(make_documents_df(spark, enumerate(texts)), secret)
    return [row.text for row in result_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def new(spark):
    return dict(zip(TEXTS, pseudonymize_texts(spark, TEXTS.values()), strict=True))


def shape(text):
    """Return a format mask that maps each letter to its script and case, and each digit to 9."""
    return [
        (unicodedata.name(char).split()[0], char.isupper()) if char.isalpha() else char
        for char in re.sub(r"\d", "9", text)
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    weighted = (
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(extract_digits(number)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


@pytest.mark.parametrize("name", ["email", "phone", "card", "account", "others"])
def test_surrogates_preserve_format(new, name):
    assert new[name] != TEXTS[name] and shape(new[name]) == shape(TEXTS[name])


def test_email_surrogate_is_consistent_across_case_and_documents(new):
    lower, upper = re.findall(r"\S+@[\w.]+", new["email"])
    assert lower.upper() == upper and lower.endswith(".com") and "kalo" not in lower
    assert new["far"] == TEXTS["far"].replace("kalo.mi7@mail.example.com", lower)


def test_numeric_surrogates_are_consistent_and_preserve_country_and_validity(new):
    spaced, dotted, compact, german = new["phone"].split(" / ")
    assert (
        extract_digits(spaced)
        == "1" + extract_digits(dotted)
        == extract_digits(compact)
        != "12025550147"
    )
    assert german.startswith("+49 ") and german != "+49 30 5550 1234"
    spaced_card, compact_card, invalid_card = new["card"].split(" / ")
    assert (
        extract_digits(spaced_card) == compact_card != "4111111111111111"
        and compact_card[0] == "4"
    )
    assert passes_luhn(compact_card) and not passes_luhn(invalid_card)
    assert str(ipaddress.ip_address(new["others"].split()[0])) != "192.0.2.17"


def test_iban_surrogates_are_consistent_and_preserve_country_and_validity(new):
    spaced, compact, british = new["account"].replace(" ", "").split("/")
    assert spaced == compact != "DE89370400440532013000"
    assert (compact[:2], british[:2]) == ("DE", "GB")
    for iban in (compact, british):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_name_surrogates_are_consistent_across_case(new):
    names = new["capitals"].split(" / ")
    assert [name.upper() for name in names[::2]] == names[1::2]
    assert set(new["capitals"].split()) & set(TEXTS["capitals"].split()) == {"/"}


def test_name_surrogates_preserve_gender_shared_surnames_and_coreference(new):
    pattern = r"(\w+) (\w+) met (\w+) \2\. Later Dr\. (\w+) thanked \1 and \4\."
    female_name, surname, male_name, doctor_surname = re.fullmatch(
        pattern, new["names"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["latin female"]
        and male_name in GIVEN_NAMES["latin male"]
    )
    assert not {female_name, surname, male_name, doctor_surname} & {
        "Anna",
        "Kalomi",
        "Peter",
        "Terasi",
    }
    assert shape(surname) == shape("Kalomi") and surname != doctor_surname
    assert (
        shape(new["double"]) == shape(TEXTS["double"]) and "Terasi" not in new["double"]
    )


def test_name_surrogates_preserve_script_and_gendered_suffixes(new):
    *names, email = new["scripts"].split(" / ")
    expected = [
        ("cyrillic female", "ова"),
        ("cyrillic male", "ов"),
        ("greek female", "ου"),
    ]
    originals = TEXTS["scripts"].split(" / ")
    for name, original, (group, suffix) in zip(
        names, originals[:3], expected, strict=True
    ):
        given_name, surname = name.split()
        assert (
            given_name in GIVEN_NAMES[group]
            and given_name not in original
            and surname not in original
        )
        assert surname.endswith(suffix) and shape(surname) == shape(original.split()[1])
    assert shape(email) == shape(originals[3]) and not email.startswith("田中")


def test_surrogates_in_dense_value_space_are_unique_and_exclude_originals(spark):
    originals = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    surrogates = pseudonymize_texts(spark, originals)
    assert len(set(surrogates)) == len(originals) and not set(surrogates) & set(
        originals
    )


def test_surrogates_are_deterministic_per_secret_and_non_pii_is_unchanged(spark, new):
    assert pseudonymize_texts(spark, [TEXTS["email"]] * 2) == [new["email"]] * 2
    assert pseudonymize_texts(spark, [TEXTS["email"]], b"another") != [new["email"]]
    assert new["clean"] == TEXTS["clean"]


def test_handles_edge_case_and_empty_inputs(odd_docs, no_docs):
    for docs_df in (odd_docs, no_docs):
        assert_same_rows(pseudonymize_pii(docs_df, SECRET), docs_df)


@pytest.mark.usefixtures("built_in_only")
def test_replaces_all_pii_in_sample(spark, sample_dir, sample_docs):
    pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\d+(?:\.\d+){3}"
    )
    rows = sorted(collect_rows(queries.pii_surrogates(spark, sample_dir)))
    for (_, text, count), doc in zip(rows, sample_docs, strict=True):
        originals = pattern.findall(doc["text"])
        assert count == len(originals) and not set(originals) & set(
            pattern.findall(text)
        )
        assert pattern.split(text) == pattern.split(doc["text"])
