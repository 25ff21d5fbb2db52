"""Tests that pseudonyms are valid, consistent and reversible. All PII here is synthetic."""

import itertools
import re
import unicodedata
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from custlens.llm.feistel import FeistelCipher
from custlens.llm.pseudonyms import pseudonymise, restore
from custlens.llm.queries import SECRET_CONFIG_KEY, pseudonymised_documents
from custlens.queries.tables import table as stored_table
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    get_physical_plan,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, table

SECRET = "made-up secret"
PII_SAMPLES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": [
        *["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
        *["BE68 5390 0754 7034", "MT84MALT011000012345MTLCAST001S"],
    ],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "phone": [
        *["+1 (212) 555-0142", "212.555.0142", "+12125550142"],
        *["+44 20 7946 0958", "+1 (100) 555-0142"],
    ],
    "ipv4": ["192.0.2.44", "010.255.100.9"],
    "email": ["Jo.Doe+42@mail.example.com", "jo.doe+42@mail.example.com"],
    "date": [
        "1990-11-25",
        "25.11.1990",
        "11/25/1990",
        "November 25, 1990",
        "25 November 1990",
    ],
}
PII_NEAR_MISSES = (
    "4111111111111112 GB83 WEST 1234 5698 7654 32, 666-45-6789, 123-00-6789, 256.1.1.1, 1.2.3.4.5, "
    "2023-02-29, 31.04.2020, 13/13/2020, 1899-12-31, Version 2.0, 3.14159265, a4111111111111111, "
    "100 200 3000, 10.1.2.2020, 2100-01-01, 31 Nov 1990, 0/1/2000"
)


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def is_valid_card_number(value: str) -> bool:
    luhn_terms = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        value[0] in "23456"
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, list[str]]:
    samples = [
        (kind, value) for kind, values in PII_SAMPLES.items() for value in values
    ]
    records = [(doc_id, f"See ({value}).") for doc_id, (_, value) in enumerate(samples)]
    pseudonymised = sorted(rows(pseudonymise(documents(spark, records), SECRET)))
    restored_df = restore(documents(spark, [row[:2] for row in pseudonymised]), SECRET)
    assert_same_rows(restored_df.select("doc_id", "text"), records)
    pseudonyms_by_kind = {kind: [] for kind in PII_SAMPLES}
    for (kind, value), (_, text, *_, (replacement,)) in zip(samples, pseudonymised):
        assert (replacement.kind, text) == (kind, f"See ({replacement.value}).")
        assert replacement.value != value
        assert kind == "date" or shape(replacement.value) == shape(value)
        pseudonyms_by_kind[kind].append(replacement.value)
    return pseudonyms_by_kind


def test_pseudonyms_are_valid_for_each_pii_kind(pseudonyms):
    assert all(map(is_valid_card_number, pseudonyms["card"]))
    for iban in pseudonyms["iban"]:
        rearranged = (iban[4:] + iban[:4]).replace(" ", "")
        assert int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
    assert not any(
        re.search("^(000|666|9)|-00-|-0000", ssn) for ssn in pseudonyms["ssn"]
    )
    assert (
        max(
            int(octet) for address in pseudonyms["ipv4"] for octet in address.split(".")
        )
        <= 255
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert extract_digits(pseudonyms["card"][0]) == extract_digits(
        pseudonyms["card"][1]
    )
    assert len({extract_digits(phone)[-10:] for phone in pseudonyms["phone"][:3]}) == 1
    assert pseudonyms["phone"][3].startswith("+44 ")
    assert pseudonyms["email"][0].lower() == pseudonyms["email"][1]
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"]
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1


def pseudonymize_texts(spark, texts: list[str], transform=pseudonymise) -> list[str]:
    result = rows(
        transform(documents(spark, enumerate(texts)), SECRET), "doc_id", "text"
    )
    return [text for _, text in sorted(result)]


def test_pseudonyms_are_independent_of_surrounding_text(spark, pseudonyms):
    mapping = {
        value: pseudonym
        for kind in PII_SAMPLES
        for value, pseudonym in zip(PII_SAMPLES[kind], pseudonyms[kind])
    }
    cases = [
        *(("{} {}", pair) for pair in itertools.product(mapping, repeat=2)),
        *(
            (f"{{}} {suffix}", [iban])
            for iban in PII_SAMPLES["iban"]
            for suffix in ("2024", "BANK", "25")
        ),
        *(
            (f"{prefix} {{}}", [card])
            for card in PII_SAMPLES["card"]
            for prefix in ("2024", "BE12")
        ),
    ]
    actual = pseudonymize_texts(
        spark, [template.format(*values) for template, values in cases]
    )
    assert actual == [
        template.format(*map(mapping.get, values)) for template, values in cases
    ]


def test_non_ascii_email_pseudonyms_preserve_unicode_script(spark):
    texts = [
        f"{name}@example.com" for name in ("иван", "Γιώργος", "éüß", "דוד", "سلمى")
    ]
    pseudonymised = pseudonymize_texts(spark, texts)
    assert not set(pseudonymised) & set(texts)
    scripts = [
        [unicodedata.name(char).split()[0] for char in "".join(t)]
        for t in (texts, pseudonymised)
    ]
    assert scripts[0] == scripts[1]
    assert pseudonymize_texts(spark, pseudonymised, restore) == texts


def test_dates_are_permuted_within_each_format(spark):
    days = [date(1996, 1, 1) + timedelta(offset) for offset in range(366)]
    date_formats = [
        "%d/%m/%Y",
        "%m/%d/%Y",
        "%-m/%-d/%Y",
        "%-d.%-m.%Y",
        "%d-%m-%Y",
        "%B %d, %Y",
    ]
    texts = sorted(
        {day.strftime(date_format) for day in days for date_format in date_formats}
    )
    *pseudonymised, abbreviated_date, iso_date = pseudonymize_texts(
        spark, [*texts, "25-Nov-1990", "1990-11-25"]
    )
    assert len(set(pseudonymised)) == len(texts)
    assert sum(old == new for old, new in zip(texts, pseudonymised)) <= len(
        date_formats
    )
    assert all(
        shape(old) == shape(new)
        for old, new in zip(texts, pseudonymised)
        if " " not in old
    )
    assert pseudonymize_texts(spark, pseudonymised, restore) == texts
    assert abbreviated_date == date.fromisoformat(iso_date).strftime("%d-%b-%Y")


def test_feistel_cipher_is_permutation_dependent_on_secret_and_tweak(spark):
    domain = list(itertools.product(range(10), range(3), range(7)))
    input_df = table(spark, [(list(n),) for n in domain], "n array<int>")
    radices = lit([10, 3, 7])
    ciphers = [
        FeistelCipher(SECRET, "a"),
        FeistelCipher(SECRET, "b"),
        FeistelCipher("another", "a"),
    ]
    encrypted = [cipher.permute(input_df.n, radices) for cipher in ciphers]
    decrypted = FeistelCipher(SECRET, "a", inverse=True).permute(encrypted[0], radices)
    *permutations, restored = (
        tuple(map(tuple, column))
        for column in zip(*rows(input_df.select(*encrypted, decrypted)))
    )
    assert all(sorted(permutation) == domain for permutation in permutations)
    assert len({*permutations, restored}) == 4
    assert list(restored) == domain


def test_dates_round_trip_across_supported_range(spark):
    days = [
        date(1900, 1, 1) + timedelta(offset)
        for offset in (*range(0, 73_049, 61), 73_048)
    ]
    text = " ".join(map(str, days))
    (pseudonymised,) = pseudonymise(
        documents(spark, [(1, text)]), SECRET, ["date"]
    ).collect()
    assert len({date.fromisoformat(day) for day in pseudonymised.text.split()}) == len(
        days
    )
    assert (
        restore(documents(spark, [(1, pseudonymised.text)]), SECRET, ["date"])
        .first()
        .text
        == text
    )


def test_near_misses_and_edge_case_rows_are_unchanged(spark):
    long_text = "1" * 300_000 + " " + "a." * 100_000 + " 2020" * 50_000
    records = [
        (1, PII_NEAR_MISSES),
        (1, PII_NEAR_MISSES),
        (None, "plain"),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    result_df = pseudonymise(
        with_conflicting_columns(documents(spark, records)), SECRET
    )
    actual_df = result_df.select("doc_id", "text", "replacements")
    assert_same_rows(actual_df, [(*record, []) for record in records])
    assert preserves_conflicting_columns(result_df)
    assert rows(pseudonymise(documents(spark, []), SECRET, ["card"])) == []


def test_pii_is_replaced_and_restored_on_shared_dataset(spark, larger_shop, setting):
    setting(SECRET_CONFIG_KEY, SECRET)
    result_df = pseudonymised_documents(spark, larger_shop)
    assert not uses_python_udf(result_df)
    assert "Exchange" not in get_physical_plan(result_df)

    originals = rows(stored_table(spark, larger_shop, "documents"), "doc_id", "text")
    pseudonymised = dict(rows(result_df, "doc_id", "text"))
    for doc_id, text in originals:
        pii_values = re.findall(r"\S+@\S+|\(\d{3}\) [\d-]{8}|\d+\.\d+\.\d+\.\d+", text)
        pii_values += filter(is_valid_card_number, re.findall(r"\b\d{16}\b", text))
        assert not any(value in pseudonymised[doc_id] for value in pii_values)
        assert pii_values or pseudonymised[doc_id] == text
    restored_df = restore(documents(spark, pseudonymised.items()), SECRET)
    assert_same_rows(restored_df.select("doc_id", "text"), originals)


def test_rejects_empty_secret_or_invalid_pii_kinds(spark):
    for secret, kinds in (("", ["card"]), (SECRET, ["name"]), (SECRET, [])):
        with pytest.raises(ValueError, match="secret"):
            pseudonymise(documents(spark, []), secret, kinds)
