"""Decoders that each remove one layer of encoding and track every character's source offsets.

Decoded bytes are stored as Latin-1 strings (one character per byte), so that binary and text
layers can use the same decoders.
"""

import binascii
import bz2
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Generator, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import zstandard

_URL_ESCAPE = re.compile(r"%(?:[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4})")
# Matches backslash escapes, character references, and the invisible and full-width characters used
# for obfuscation, as code points or UTF-8 bytes. Dropping NUL also recovers ASCII from UTF-16.
_UNICODE_ESCAPE = re.compile(
    r"\\(?:u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|x[0-9A-Fa-f]{2}|u\{[0-9A-Fa-f]{1,6}\})"
    r"|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});"
    r"|[\x00\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
    r"|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef[\xbb-\xbd][\x80-\xbf]"
)
_UNICODE_PREFILTER = re.compile(
    r"[\\&\x00\xe2\xef\u200b-\u200d\u2060\ufeff\uff01-\uff5e]"
)
_INVISIBLE_CHARS = "\x00\u200b\u200c\u200d\u2060\ufeff"

# Standard or URL-safe base64. A match continues past a line break after 60 or more characters.
_BASE64 = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*", re.ASCII)
_TO_STANDARD_ALPHABET = str.maketrans("-_", "+/", "\r\n")
# Secrets have at least 12 characters, so data without a printable run that long cannot contain one.
_PRINTABLE_RUN = re.compile(rb"(?:[ -~]\x00?|[\xe2\xef][\x80-\xbf]{2}){12}")

# Magic bytes that identify each compression format.
_MAGIC_BY_CODEC = {
    "gzip": ("\x1f\x8b",),
    "zlib": ("\x78\x01", "\x78\x5e", "\x78\x9c", "\x78\xda"),
    "bzip2": ("BZh",),
    "xz": ("\xfd7zXZ\x00",),
    "zstd": ("\x28\xb5\x2f\xfd",),
}
_ALL_MAGIC_PREFIXES = tuple(
    magic for magics in _MAGIC_BY_CODEC.values() for magic in magics
)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
    "zlib": lambda: zlib.decompressobj(),
    "bzip2": lambda: bz2.BZ2Decompressor(),
    "xz": lambda: lzma.LZMADecompressor(memlimit=1 << 28),
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
_PADDING = re.compile(rb"\x00*")
# Input chunks are small so that decompressors with no output limit return a few MB at most.
_INPUT_CHUNK_BYTES = 128
_OUTPUT_CHUNK_BYTES = 1 << 16

MIN_CHUNK_CHARS = 1 << 12

# Prefilters in Arrow's RE2 syntax. Any text that ``unwrap`` can decode matches at least one.
_NON_WORD_PATTERN = r"(?:[\d+/_-]|[a-z][A-Z]|[A-Z]{2}[a-z])"
ENCODING_PREFILTERS = (
    r"%[0-9A-Fa-fu]|\\[uUx]|&#|[\xe2\xef][\x80-\xbf]",
    r"[\x00\x{200b}-\x{200d}\x{2060}\x{feff}\x{ff01}-\x{ff5e}]",
    rf"[\w+/-]{{7}}{_NON_WORD_PATTERN}|{_NON_WORD_PATTERN}[\w+/-]{{7}}|[\w+/-]{{60}}",
    *(
        "^" + "".join(rf"\x{ord(byte):02x}" for byte in magic)
        for magic in _ALL_MAGIC_PREFIXES
    ),
)


class DecodedSegment(NamedTuple):
    """A decoded segment of a text. Character ``i`` maps to source span ``[starts[i], ends[i])``.

    ``is_piece`` marks one of the overlapping chunks of a segment too large to buffer in full.
    """

    codec: str
    text: str
    starts: Sequence[int]
    ends: Sequence[int]
    is_piece: bool = False


def unwrap(text: str, max_chars: int) -> Iterator[DecodedSegment]:
    """Yield every segment obtained by decoding one layer of some part of a text.

    Large decompressed output is split into chunks of ``max_chars`` (at least ``MIN_CHUNK_CHARS``)
    with 25% overlap, so a decompression bomb costs time but little memory. Trailing data after a
    compressed stream is also decoded.
    """
    start = (
        (yield from _decompress(text, max_chars))
        if text.startswith(_ALL_MAGIC_PREFIXES)
        else 0
    )
    for part in _decode(text[start:]):
        yield (
            part._replace(starts=part.starts + start, ends=part.ends + start)
            if start
            else part
        )


def _decode(text: str) -> Iterator[DecodedSegment]:
    if "%" in text:
        yield from _unescape_lines(text, "url", _URL_ESCAPE, _decode_escape)
    if _UNICODE_PREFILTER.search(text):
        yield from _unescape_lines(
            text, "unicode", _UNICODE_ESCAPE, _decode_unicode_escape
        )
    for match in _BASE64.finditer(text):
        yield from _decode_base64(match)


def _unescape_lines(
    text: str, codec: str, escape: re.Pattern, unescape: Callable[[str], str]
) -> Iterator[DecodedSegment]:
    """Decode each line that contains escapes, yielding the full line to keep a secret's context."""
    line_end = 0
    while first_match := escape.search(text, line_end):
        line_start = text.rfind("\n", 0, first_match.start()) + 1
        line_end = (
            newline
            if (newline := text.find("\n", first_match.end())) >= 0
            else len(text)
        )
        starts = np.arange(line_start, line_end, dtype=np.int32)
        ends = starts + 1
        mask = np.ones(len(starts), bool)
        parts, pos = [], line_start
        for match in escape.finditer(text, first_match.start(), line_end):
            char = unescape(match[0])
            start = match.start() - line_start
            parts += [text[pos : match.start()], char]
            mask[start + len(char) : match.end() - line_start] = False
            ends[start] = pos = match.end()
        yield DecodedSegment(
            codec, "".join(parts) + text[pos:line_end], starts[mask], ends[mask]
        )


def _decode_escape(escape: str) -> str:
    is_decimal = escape.startswith("&#") and escape[2].isdigit()
    code = int(escape.strip("%\\&#uUxX{};"), 10 if is_decimal else 16)
    return chr(code) if code < 0xD800 or 0xE000 <= code < 0x110000 else "\ufffd"


def _decode_unicode_escape(escape: str) -> str:
    if len(escape) == 1:
        return (
            "" if escape in _INVISIBLE_CHARS else unicodedata.normalize("NFKC", escape)
        )
    return (
        _decode_escape(escape)
        if escape.isascii()
        else escape.encode("latin-1").decode()
    )


def _decode_base64(match: re.Match) -> Iterator[DecodedSegment]:
    """Decode a base64 match, yielding only printable or compressed output. Skip plain words.

    The match may have a non-base64 prefix, such as a path, so all four alignments are tried.
    """
    if match[0].isalpha() and (match[0][1:].islower() or match[0].isupper()):
        return
    digits = match[0].translate(_TO_STANDARD_ALPHABET)
    for alignment in range(4):
        end = len(digits) - ((len(digits) - alignment) % 4 == 1)
        data = binascii.a2b_base64(digits[alignment:end] + "==")
        text = data.decode("latin-1")
        if text.startswith(_ALL_MAGIC_PREFIXES) or _PRINTABLE_RUN.search(data):
            is_digit = np.frombuffer(match[0].encode(), np.uint8) > ord(" ")
            offsets = (match.start() + np.flatnonzero(is_digit)[alignment:]).astype(
                np.int32
            )
            first_digit = np.arange(len(data)) * 4 // 3
            yield DecodedSegment(
                "base64", text, offsets[first_digit], offsets[first_digit + 1] + 1
            )


def _decompress(text: str, max_chars: int) -> Generator[DecodedSegment, None, int]:
    """Decompress a text's leading streams and return the end offset of the last intact one.

    Their output is concatenated, since a secret may span two streams. The source span of every
    output byte is the entire text.
    """
    decompressor = _MultiStreamDecompressor(text)
    chunk_size = max(max_chars, MIN_CHUNK_CHARS)
    codec, buffer, is_chunked = _detect_codec(text, 0), bytearray(), False

    def make_segment(data: bytearray) -> DecodedSegment:
        starts, ends = (np.broadcast_to(offset, len(data)) for offset in (0, len(text)))
        return DecodedSegment(codec, data.decode("latin-1"), starts, ends, is_chunked)

    for output in decompressor:
        buffer += output
        while len(buffer) > chunk_size:
            is_chunked = True
            yield make_segment(buffer[:chunk_size])
            del buffer[: chunk_size - chunk_size // 4]
    if buffer:
        yield make_segment(buffer)
    return decompressor.end


def _detect_codec(text: str, start: int) -> str | None:
    return next(
        (
            name
            for name, magics in _MAGIC_BY_CODEC.items()
            if text.startswith(magics, start)
        ),
        None,
    )


class _MultiStreamDecompressor:
    """Incrementally decompresses concatenated streams, stopping at corrupt or truncated data."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.data = text.encode("latin-1", "replace")
        self.end = 0

    def __iter__(self) -> Iterator[bytes]:
        while codec := _detect_codec(self.text, self.end):
            reader, pos = _DECOMPRESSORS[codec](), self.end
            try:
                while not reader.eof and (
                    chunk := self.data[pos : pos + _INPUT_CHUNK_BYTES]
                ):
                    pos += len(chunk)
                    if codec in ("bzip2", "xz"):
                        yield reader.decompress(chunk, _OUTPUT_CHUNK_BYTES)
                        while not (reader.eof or reader.needs_input):
                            yield reader.decompress(b"", _OUTPUT_CHUNK_BYTES)
                    else:
                        yield reader.decompress(chunk)
            except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
                return
            if not reader.eof:
                return
            self.end = _PADDING.match(self.data, pos - len(reader.unused_data)).end()
