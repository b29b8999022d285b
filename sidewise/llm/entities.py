"""Detect PII in text and normalise each entity's spelling variants to one canonical value."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from sidewise.llm.names import FAMILY, GIVEN, GIVEN_NAMES, TITLES, base_form
from sidewise.llm.secrets import ASSIGNMENT

MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "value": pa.string(),
        }
    )
)

_EMAIL = re.compile(r"(?<![\w.%+-])[.%+-]*(\w[\w.%+-]*@(?:[\w-]+\.)+[^\W\d_]{2,})")
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMBER = re.compile(
    rf"""(?=[\d(+])(?<![A-Za-z\d])(?<!\d\.)(?:
        (?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})
      | (?P<ssn>\d{{3}}-\d\d-\d{{4}})
      | (?P<card>\d{{15,16}} | \d{{4}}(?:[ -]\d{{4}}){{3}} | \d{{4}}[ -]\d{{6}}[ -]\d{{5}})
      | (?:\+\d{{1,3}}[ .-]?)?(?P<phone>(?:\(\d{{3}}\)[ ]?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}})
      | \+(?:[17]|\d\d\d(?=[ .-])|\d\d)[ .-]?(?P<phone_abroad>\(?\d(?:\)?[ .-]?\d){{6,11}})
    )(?![A-Za-z\d]|\.\d)""",
    re.ASCII | re.VERBOSE,
)
_IBAN = re.compile(
    r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b", re.ASCII
)
_IPV6 = re.compile(
    r"(?<![\w:])[\da-f]{1,4}(?:::?[\da-f]{1,4}){2,7}(?!\w|:\w)", re.ASCII | re.I
)

_NAME_WORD = r"\p{Lu}(?:\p{Ll}+|['’]\p{Lu}\p{Ll}+)(?:-?\p{Lu}\p{Ll}+)?\b"
_TITLE_PATTERN = "|".join(TITLES)
_GIVEN_NAME_PATTERN = "|".join(name.capitalize() for name in GIVEN_NAMES)
_CAPITALISED = regex.compile(rf"\b{_NAME_WORD}")
_PERSON = regex.compile(
    rf"\b(?=\p{{Lu}})(?:(?:(?P<title>{_TITLE_PATTERN})\.? )+(?P<word>{_NAME_WORD})"
    rf"|(?P<word>{_GIVEN_NAME_PATTERN}) (?P<word>{_NAME_WORD}))(?: (?P<word>{_NAME_WORD})){{0,2}}"
)


class Mention(NamedTuple):
    """A detected entity: its span in code points (end exclusive), kind and canonical value."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(texts: pa.Array) -> pa.Array:
    """Return each text's mentions as ``MENTIONS_TYPE``, ordered by position.

    When mentions overlap, the earliest is kept, with ties going to the longest. Each detector runs
    only on texts that match its prefilter regex, which Arrow evaluates in linear time.
    """
    detectors = {
        "@": _find_emails,
        r"\d[\d ().-]{5,}\d": _find_numeric_entities,
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}": _find_ibans,
        "[:=]": _find_secrets_and_ipv6,
        rf"(?:(?:{_TITLE_PATTERN})\.?|{_GIVEN_NAME_PATTERN}) \p{{Lu}}": _find_person_names,
    }
    mentions_by_row: list[list[Mention]] = [[] for _ in range(len(texts))]
    for prefilter, detect in detectors.items():
        is_candidate = pc.match_substring_regex(texts, prefilter).fill_null(False)
        for row in np.flatnonzero(is_candidate):
            mentions_by_row[row] += detect(texts[row].as_py())
    return pa.array(
        [list(_drop_overlapping_mentions(mentions)) for mentions in mentions_by_row],
        MENTIONS_TYPE,
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(product, 10)) for product in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _drop_overlapping_mentions(mentions: list[Mention]) -> Iterator[Mention]:
    last_end = 0
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.end)):
        if mention.start >= last_end:
            last_end = mention.end
            yield mention


def _find_emails(text: str) -> Iterator[Mention]:
    return (
        Mention(*match.span(1), "email", match[1].lower())
        for match in _EMAIL.finditer(text)
    )


def _find_numeric_entities(text: str) -> Iterator[Mention]:
    """Find IPv4 addresses, SSNs, card numbers and phone numbers (excluding the country code)."""
    for match in _NUMBER.finditer(text):
        kind, parts = match.lastgroup, re.findall(r"\d+", match[match.lastgroup])
        value = (
            ".".join(str(int(part)) for part in parts)
            if kind == "ipv4"
            else "".join(parts)
        )
        yield Mention(*match.span(kind), kind.removesuffix("_abroad"), value)


def _find_ibans(text: str) -> Iterator[Mention]:
    for match in _IBAN.finditer(text):
        if iban_remainder(value := match[0].replace(" ", "")) == 1:
            yield Mention(*match.span(), "iban", value)


def _find_secrets_and_ipv6(text: str) -> Iterator[Mention]:
    """Find passwords, access tokens and IPv6 addresses."""
    for match in ASSIGNMENT.pattern.finditer(text):
        start = match.start("value")
        value = match["value"].rstrip(".")
        if len(value) >= ASSIGNMENT.min_length and any(map(str.isalnum, value)):
            yield Mention(start, start + len(value), "key", value)
    for match in _IPV6.finditer(text) if ":" in text else ():
        try:
            address = ipaddress.IPv6Address(match[0])
        except ValueError:
            continue
        yield Mention(*match.span(), "ipv6", address.compressed)


def _find_person_names(text: str) -> Iterator[Mention]:
    """Find names that follow a title, or known given names followed by capitalised words.

    Each word of a detected name is a separate entity, and is also matched wherever it appears on
    its own in the same text.
    """
    name_parts: dict[str, tuple[str, str]] = {}
    for match in _PERSON.finditer(text):
        words = match.captures("word")
        gender_hints = map(TITLES.get, match.captures("title"))
        gender = next((hint for hint in gender_hints if hint != GIVEN), GIVEN)
        for index, word in enumerate(words):
            name = word.lower()
            kind = GIVEN_NAMES.get(name) or (
                gender if index == 0 and len(words) > 1 else FAMILY
            )
            name_parts.setdefault(
                word, (kind, base_form(name) if kind == FAMILY else name)
            )
    for match in _CAPITALISED.finditer(text) if name_parts else ():
        if match[0] in name_parts:
            yield Mention(*match.span(), *name_parts[match[0]])
