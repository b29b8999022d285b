"""Tests for PII detection and surrogate format, uniqueness and coreference. All personal data is synthetic."""

import ipaddress
import re

import pyarrow as pa
import pytest

from sidewise.llm.entities import find_mentions, iban_remainder, luhn_remainder
from sidewise.llm.names import (
    CYRILLIC,
    FEMALE,
    GIVEN_NAMES,
    GREEK,
    LATIN,
    MALE,
    detect_script,
)
from sidewise.llm.queries import surrogate_texts
from sidewise.llm.surrogates import assign_surrogates, replace_entities
from tests.llm.support import collect_by_id, documents, random_text
from tests.support import make_df, collect_sorted_rows

KEY = b"a key for the tests"
FORMATTED = {
    "email": "Jo.Doe_7@Mail.Example.org",
    "phone": "(017) 555-0113",
    "card": "4111 1111 1111 1111",
    "ssn": "000-12-3456",
    "ipv4": "192.0.2.014",
    "ipv6": "2001:db8::8a2e:7334",
    "iban": "GB82 WEST 1234 5698 7654 32",
}


def extract_mentions(text: str | None) -> list[tuple[str, str]]:
    (mentions,) = find_mentions(pa.array([text], pa.string())).to_pylist()
    return [
        (mention["kind"], text[mention["start"] : mention["end"]])
        for mention in mentions
    ]


def collect_surrogates(*texts: str, key: bytes = KEY) -> list[list[str]]:
    rows = collect_by_id(replace_entities(documents(*texts), key)).values()
    return [[row.text[span.start : span.end] for span in row.spans] for row in rows]


def shape(value: str) -> str:
    return re.sub(r"\d", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", value)))


@pytest.mark.parametrize(("kind", "value"), [*FORMATTED.items(), ("ipv4", "1.2.33.4")])
def test_detects_each_entity_type_next_to_punctuation(kind, value):
    assert extract_mentions(f"é😀 [{value}]. Or {value}.") == [(kind, value)] * 2


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "Version 1.2.3.4.5 of 2019-11-03, 12:30:45",
        "3.141592653589793",
        "Anna came home.",
    ],
)
def test_ignores_non_pii_numbers_and_single_capitalized_words(text):
    assert extract_mentions(text) == []


def test_surrogates_preserve_format_and_have_valid_check_digits():
    (surrogates,) = collect_surrogates(" and ".join(FORMATTED.values()))
    surrogate_by_kind = dict(zip(FORMATTED, surrogates, strict=True))
    assert all(surrogate_by_kind[kind] != value for kind, value in FORMATTED.items())
    assert all(
        shape(surrogate_by_kind[kind]) == shape(FORMATTED[kind])
        for kind in FORMATTED.keys() - {"ipv6"}
    )
    assert [kind for kind, _ in extract_mentions(" and ".join(surrogates))] == list(
        FORMATTED
    )
    assert luhn_remainder(surrogate_by_kind["card"].replace(" ", "")) == 0
    assert iban_remainder(surrogate_by_kind["iban"].replace(" ", "")) == 1
    assert ipaddress.ip_address(surrogate_by_kind["ipv6"]).version == 6


def test_name_surrogates_preserve_gender_script_and_coreference():
    latin, cyrillic, greek, emails = collect_surrogates(
        "Anna Quill met Peter Quill. Then Ms. Quill left, and Anna slept.",
        "Ольга Тестова и Иван Тестов",
        "Ελένη Δοκιμοπούλου",
        "почта@пример.рф 名前@example.com",
    )
    female_name, surname, male_name = latin[:3]
    assert latin == [female_name, surname, male_name, surname, surname, female_name]
    assert not {female_name, surname, male_name} & {"Anna", "Quill", "Peter"}
    given_names = [female_name, male_name, cyrillic[0], cyrillic[2], greek[0]]
    assert [GIVEN_NAMES[name.lower()] for name in given_names] == [
        FEMALE,
        MALE,
        FEMALE,
        MALE,
        FEMALE,
    ]
    assert cyrillic[1] == cyrillic[3] + "а"
    for names, script in [
        (latin, LATIN),
        (cyrillic + emails[:1], CYRILLIC),
        (greek, GREEK),
    ]:
        assert all(
            detect_script(letter) is script
            for letter in "".join(names)
            if letter.isalpha()
        )
    assert re.fullmatch(r"[一-鿿]{2}@[a-z]{7}\.com", emails[1])


def test_surrogates_are_consistent_across_formats_and_documents_and_depend_on_key():
    texts = [
        "a@example.com +1 (017) 555-0113",
        f"{random_text(0, 99)} A@EXAMPLE.COM 017.555.0113",
    ]
    (email, phone), (uppercase_email, dotted_phone) = collect_surrogates(*texts)
    assert uppercase_email == email.upper()
    assert re.findall(r"\d", phone) == re.findall(r"\d", dotted_phone)
    assert collect_surrogates(*texts, key=b"another key")[0] != [email, phone]


def test_surrogates_are_unique_and_disjoint_from_originals_when_value_space_is_exhausted():
    entities = [
        *(("ipv4", ".".join(f"{number:04d}")) for number in range(5200)),
        *((FEMALE, name) for name in LATIN.names[FEMALE]),
    ]
    assignments = collect_sorted_rows(
        assign_surrogates(make_df("kind string, value string", *entities * 2), KEY)
    )
    surrogates = {surrogate for _, _, surrogate in assignments}
    assert len(assignments) == len(surrogates) == len(entities)
    assert not surrogates & {value for _, value in entities}


def test_collision_resolution_is_independent_of_partitioning():
    entities_df = make_df(
        "kind string, value string", *(("phone", f"{n:03d}") for n in range(150))
    )
    first, second = (
        collect_sorted_rows(assign_surrogates(entities_df.repartition(n), KEY))
        for n in (1, 7)
    )
    assert first == second


def test_replaces_only_pii_in_corpus(spark, corpus, corpus_texts):
    pii_pattern = re.compile(
        r"\w+@[\w.]+\w|\d{3}-\d{4}|\d{16}|\d+\.\d+\.\d+\.\d+|[0-9a-fA-F]{40}"
    )
    rows = collect_by_id(surrogate_texts(spark, corpus.path))
    for doc_id, text in corpus_texts.items():
        originals = pii_pattern.findall(text)
        assert (rows[doc_id].text == text) == (not originals)
        assert not any(value in rows[doc_id].text for value in originals)
        assert len(rows[doc_id].text) == len(text)
