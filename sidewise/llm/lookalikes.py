"""Generate HMAC-seeded surrogate candidates for entities and format them to match each mention."""

import hmac
import ipaddress
import random
import string
import unicodedata

from sidewise.llm.entities import iban_remainder, luhn_remainder
from sidewise.llm.names import (
    FAMILY,
    FEMALE,
    GIVEN,
    MALE,
    base_form,
    feminine_form,
    detect_script,
)

# A format may run out of unused values. Candidates get longer at every multiple of this many
# attempts, so every entity is guaranteed a surrogate.
ATTEMPTS_PER_LENGTH = 32
_ATTEMPTS_WITH_LISTED_NAMES = 4

_NAME_KINDS = (FEMALE, MALE, GIVEN, FAMILY)


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a canonical surrogate of the same kind and format, unlinkable without the key."""
    rng = random.Random(
        hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256")
    )
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if kind in _NAME_KINDS:
        return _generate_name(rng, kind, value, attempt)
    if kind == "ipv4":
        return ".".join(
            _generate_octet(rng, octet, extra_length) for octet in value.split(".")
        )
    if kind == "ipv6":
        groups = (
            ipaddress.IPv6Address(value).exploded if extra_length else value
        ).split(":")
        random_groups = [
            "".join(rng.choices("123456789abcdef", k=len(group)))
            for group in groups[1:]
        ]
        return ipaddress.IPv6Address(":".join([groups[0], *random_groups])).compressed
    if kind == "email":
        user, _, domain = value.rpartition("@")
        host, _, tld = domain.rpartition(".")
        mailbox = _randomize_chars(rng, user + "0" * extra_length)
        return f"{mailbox}@{generate_surrogate(key, 'host', host, 0)}.{tld}"
    padded = value + "0" * extra_length
    if kind == "card":
        body = value[0] + _randomize_chars(rng, padded[1:-1])
        return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
    if kind == "iban":
        account = _randomize_chars(rng, padded[4:])
        return (
            f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02d}{account}"
        )
    if kind == "key" and set(value) <= set(string.hexdigits):
        alphabets = (string.digits, "abcdef", "ABCDEF")
        return "".join(
            rng.choice(next(a for a in alphabets if char in a)) for char in padded
        )
    return _randomize_chars(rng, padded)


def format_surrogate(kind: str, surrogate: str, original: str) -> str:
    """Apply the original mention's case, separators and inflection to a canonical surrogate."""
    if kind in _NAME_KINDS:
        is_feminine = kind == FAMILY and base_form(original.lower()) != original.lower()
        return (feminine_form(surrogate) if is_feminine else surrogate).title()
    if kind == "ipv6" and len(original) == len(ipaddress.IPv6Address(0).exploded):
        surrogate = ipaddress.IPv6Address(surrogate).exploded
    if kind in ("email", "ipv6"):
        pairs = zip(original.ljust(len(surrogate)), surrogate)
        cased = "".join(new.upper() if old.isupper() else new for old, new in pairs)
        return cased.upper() if original.isupper() else cased
    if kind == "ipv4":
        pairs = zip(original.split("."), surrogate.split("."))
        return ".".join(
            new.zfill(len(old)) if old[0] == "0" else new for old, new in pairs
        )
    if kind == "key":
        return surrogate
    chars = iter(surrogate)
    return "".join(next(chars) if old.isalnum() else old for old in original) + "".join(
        chars
    )


def _generate_name(rng: random.Random, kind: str, value: str, attempt: int) -> str:
    """Sample a known name of the same script and gender, or synthesise one on later attempts."""
    script = detect_script(value[0])
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if script is None:
        return _randomize_chars(rng, value + value[-1] * extra_length)
    if "-" in value:
        return "-".join(
            _generate_name(rng, kind, part, attempt) for part in value.split("-")
        )
    kind = rng.choice([FEMALE, MALE]) if kind == GIVEN else kind
    if attempt < _ATTEMPTS_WITH_LISTED_NAMES:
        return rng.choice(script.names[kind])
    n_syllables = 1 + extra_length + (len(value) > 6)
    pattern = [script.consonants, script.vowels] * n_syllables + [script.consonants]
    return "".join(map(rng.choice, [*pattern, script.endings[kind]]))


def _generate_octet(rng: random.Random, octet: str, range_multiplier: int) -> str:
    if range_multiplier:
        return str(rng.randrange(256 * range_multiplier))
    return str(rng.choice([range(10), range(10, 100), range(100, 256)][len(octet) - 1]))


def _randomize_chars(rng: random.Random, value: str) -> str:
    return "".join(rng.choice(_replacement_chars(char)) for char in value)


def _replacement_chars(char: str) -> str:
    """Return the possible replacements for a character.

    Digits map to digits, letters to similar letters of the same script and case, and
    non-alphanumeric characters to themselves.
    """
    if char in string.digits:
        return string.digits
    if not char.isalnum():
        return char
    if script := detect_script(char):
        is_vowel = unicodedata.normalize("NFD", char.lower())[0] in script.vowels
        letters = script.vowels if is_vowel else script.consonants
        return letters.upper() if char.isupper() else letters
    nearby_chars = map(chr, range(ord(char) & ~63, (ord(char) | 63) + 1))
    return "".join(
        other for other in nearby_chars if _char_class(other) == _char_class(char)
    )


def _char_class(char: str) -> tuple[str, str]:
    return unicodedata.category(char), unicodedata.name(char, "").partition(" ")[0]
