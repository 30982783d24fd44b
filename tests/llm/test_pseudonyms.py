"""Test that pseudonyms are valid, consistent, reversible and computed without Python UDFs."""

import hashlib
import hmac
import ipaddress
import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cellwake.llm import pseudonyms, queries
from cellwake.llm.feistel import FeistelCipher
from cellwake.session import get_pseudonym_secret
from cellwake.sources.workspace import materialize
from tests.llm import corpus

# The key and all PII in this file are synthetic test data.
SECRET = "made-up key"
VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "FR14 2004 1010 0505 0001 3M02 606": "iban",
    "BE68 5390 0754 7034": "iban",
    "123-45-6789": "ssn",
    "123 45 6789": "ssn",
    "4222222222222": "card",
    "415 555 2671": "phone",
    "aa:bb:cc:dd:ee:ff": "mac",
    "иван.петров@example.ru": "email",
    "(202) 555 0147": "phone",
    "+44 (20) 7946 0958": "phone",
    "2001:db8::8a2e:370:7334": "ipv6",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": "ipv6",
    "00:00:5e:00:53:af": "mac",
    "+1 (202) 555-0147": "phone",
    "202.555.0147": "phone",
    "+44 20 7946 0958": "phone",
    "198.51.100.7": "ipv4",
    "Jo.Doe07@mail.example.com": "email",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "February 29, 2024": "date",
    "29 February 2024": "date",
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "666-45-6789",
    "123-00-6789",
    "198.51.100.256",
    "1.2.3.4.5",
    "2023-02-29",
    "13/13/2024",
    "0.4111111111111111",
    "x4111111111111111",
    "version 4.0, 1999",
    "1700000000004",
    "ᚠᚢᚦ@example.com",
    "1001 1002 1003 1004 1005 1006",
    "items[1000::2] at 10:20:30",
]
# Each template puts a valid identifier next to a number that could be mistaken for part of it.
ADJACENT_NUMBER_CASES = [
    ("4111 1111 1111 1111", "since 2024 {}"),
    ("4111 1111 1111 1111", "order 5531 {0} {0} 0001"),
    ("BE68 5390 0754 7034", "{} 100 EUR"),
    ("+44 20 7946 0958", "{} 12 times"),
]


def shape(value):
    return re.sub("[a-zа-џ]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", value)))


def extract_digits(value):
    return re.sub(r"\D", "", value)


@pytest.fixture(scope="module")
def rows():
    combined_text = " ".join(
        [
            "+1 (202) 555-0147 198.51.100.7,",
            "; ".join(VALID_IDENTIFIERS),
            "2024-02-29T10:00",
        ]
    )
    adjacent_texts = (
        template.format(value) for value, template in ADJACENT_NUMBER_CASES
    )
    pathological_text = "9" * 50_000 + "@" + "a." * 50_000 + " 1000" * 20_000
    return corpus.with_edge_case_rows(
        [
            combined_text,
            *VALID_IDENTIFIERS,
            *INVALID_IDENTIFIERS,
            *adjacent_texts,
            pathological_text,
        ]
    )


@pytest.fixture(scope="module")
def result(spark, rows):
    return materialize(pseudonyms.pseudonymise(corpus.documents(spark, rows), SECRET))


@pytest.fixture(scope="module")
def new(result, rows):
    """Map each original text to its pseudonymised row."""
    return {dict(rows)[row.doc_id]: row for row in result.collect()}


def test_replaces_valid_identifiers_and_preserves_format(new):
    for value, kind in VALID_IDENTIFIERS.items():
        assert new[value].pseudonyms == [(kind, new[value].text)]
        assert new[value].text != value
        assert "February" in value or shape(new[value].text) == shape(value)


def test_text_without_valid_identifiers_is_unchanged(new, result, rows):
    assert result.count() == len(rows)
    for text in [*INVALID_IDENTIFIERS, *corpus.EDGE_CASE_TEXTS]:
        assert (new[text].text, new[text].n_replaced) == (text, 0)


def test_pseudonyms_are_valid_identifiers(new):
    for value, kind in VALID_IDENTIFIERS.items():
        pseudonym = new[value].text
        if kind == "card":
            luhn_terms = (
                str(int(d) << i % 2)
                for i, d in enumerate(reversed(extract_digits(pseudonym)))
            )
            assert sum(map(int, "".join(luhn_terms))) % 10 == 0
        elif kind == "iban":
            compact = pseudonym.replace(" ", "")
            assert (
                int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97
                == 1
            )
        elif kind == "ipv4":
            ipaddress.IPv4Address(pseudonym)


def test_pseudonyms_are_consistent_across_formats_and_documents(new, rows):
    assert (
        extract_digits(new["4111 1111 1111 1111"].text) == new["4111111111111111"].text
    )
    assert extract_digits(new["+1 (202) 555-0147"].text) == "1" + extract_digits(
        new["202.555.0147"].text
    )
    dates = [
        new[value].text for value, kind in VALID_IDENTIFIERS.items() if kind == "date"
    ]
    formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    assert len(set(map(datetime.strptime, dates, formats))) == 1
    ordered_values = [
        "+1 (202) 555-0147",
        "198.51.100.7",
        *VALID_IDENTIFIERS,
        "2024-02-29",
    ]
    assert [entry.value for entry in new[rows[0][1]].pseudonyms] == [
        new[v].text for v in ordered_values
    ]


def test_detects_identifiers_adjacent_to_numbers(new):
    for value, template in ADJACENT_NUMBER_CASES:
        assert new[template.format(value)].text == template.format(new[value].text)


def test_identifiers_between_random_numbers_map_consistently_and_round_trip(spark, new):
    rng = random.Random(1)

    def random_number():
        return str(rng.randrange(10 ** rng.randint(1, 5)))

    cases = [
        (f"{random_number()} {{}} {random_number()}", value)
        for value in VALID_IDENTIFIERS
        for _ in range(12)
    ]
    texts = dict(enumerate(template.format(value) for template, value in cases))
    result = materialize(
        pseudonyms.pseudonymise(corpus.documents(spark, texts.items()), SECRET)
    )
    expected = [template.format(new[value].text) for template, value in cases]
    assert [row.text for row in sorted(result.collect())] == expected
    assert dict(pseudonyms.depseudonymise(result, SECRET).collect()) == texts


def reference_feistel(digits, tweak):
    """Encrypt a string of decimal digits with a pure-Python Feistel network."""
    state = list(map(int, digits))
    for round_num in range(1, 11):
        message = (
            f"{tweak}|{[10] * len(state)}|{round_num}|{state[1 - round_num % 2 :: 2]}"
        )
        digest = hmac.new(SECRET.encode(), message.encode(), "sha256").hexdigest()
        for position in range(round_num % 2, len(state), 2):
            offset = int(
                hashlib.sha256(f"{digest}{position}".encode()).hexdigest()[:15], 16
            )
            state[position] = (state[position] + offset) % 10
    return "".join(map(str, state))


def test_pseudonyms_match_reference_feistel(new):
    assert extract_digits(new["202.555.0147"].text) == reference_feistel(
        "2025550147", "phone"
    )
    assert extract_digits(new["+44 20 7946 0958"].text) == "44" + reference_feistel(
        "2079460958", "phone"
    )
    assert extract_digits(new["BE68 5390 0754 7034"].text)[2:] == reference_feistel(
        "539007547034", "ibanBE"
    )
    payload_digits = "".join(
        group[:3] for group in new["4111 1111 1111 1111"].text.split()
    )
    assert payload_digits == "41" + reference_feistel("1" * 10, "card41")


def test_compressed_and_expanded_ipv6_map_to_same_address(new):
    addresses = [
        new[value].text for value, kind in VALID_IDENTIFIERS.items() if kind == "ipv6"
    ]
    assert len(set(map(ipaddress.IPv6Address, addresses))) == 1


def test_all_leap_year_dates_preserve_format_and_round_trip(spark):
    def format_date(day):
        formats = [
            "%Y-%m-%d",
            "%Y/%m/%d",
            "%m/%d/%Y",
            "%-m/%-d/%Y",
            "%-d.%-m.%Y",
            "%-d %B %Y",
        ]
        formats += ["%-m/%d/%Y", "%m-%d-%Y", "%b %-d, %Y", "%d %b %Y"]
        return day.strftime(
            ", ".join(formats + ["%d/%m/%Y", "%d/%-m/%Y"] * (day.day > 12))
        )

    texts = {n: format_date(datetime(2024, 1, 1) + timedelta(n)) for n in range(366)}
    result = materialize(
        pseudonyms.pseudonymise(corpus.documents(spark, texts.items()), SECRET)
    )
    actual = [row.text for row in result.collect()]
    assert actual == [format_date(datetime.fromisoformat(text[:10])) for text in actual]
    assert len(set(actual)) == 366 and len({text[:4] for text in actual}) > 120
    assert dict(pseudonyms.depseudonymise(result, SECRET).collect()) == texts


def test_depseudonymise_requires_correct_key(result, rows):
    assert Counter(
        map(tuple, pseudonyms.depseudonymise(result, SECRET).collect())
    ) == Counter(rows)
    assert not {
        row.text for row in pseudonyms.depseudonymise(result, "other").collect()
    } & set(VALID_IDENTIFIERS)


def test_feistel_cipher_is_a_permutation(spark):
    digits = F.expr("array(id % 7, id DIV 7 % 10, id DIV 70)")
    permuted = FeistelCipher(SECRET)(digits, F.lit([7, 10, 13]), F.lit("tweak"))
    pairs = spark.range(7 * 10 * 13).select(digits, permuted).collect()
    assert sorted(pair[0] for pair in pairs) == sorted(pair[1] for pair in pairs)
    assert sum(plaintext == ciphertext for plaintext, ciphertext in pairs) < 8


def test_empty_input_returns_no_rows_and_empty_key_raises(spark):
    empty_df = corpus.documents(spark, [])
    assert pseudonyms.pseudonymise(empty_df, SECRET).collect() == []
    with pytest.raises(ValueError, match="secret"):
        pseudonyms.pseudonymise(empty_df, "")


def test_replaces_sample_corpus_pii_without_python_udfs_or_shuffle(spark, tables):
    result = queries.pseudonymised_documents(spark, tables)
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
    originals = dict(
        queries.read(spark, tables, "documents").select("doc_id", "text").collect()
    )
    pii_pattern = re.compile(r"\S+@\S+\.com|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+")
    result = materialize(result)
    assert result.where("n_replaced > 0").count() > 20
    for row in result.collect():
        assert not set(pii_pattern.findall(originals[row.doc_id])) & set(
            pii_pattern.findall(row.text)
        )
    assert (
        dict(pseudonyms.depseudonymise(result, get_pseudonym_secret(spark)).collect())
        == originals
    )
