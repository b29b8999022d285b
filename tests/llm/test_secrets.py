"""Tests for secret detection in plaintext and nested encodings. All credentials here are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from sidewise.llm import secrets
from sidewise.llm.decoding import DecodedSegment
from sidewise.llm.queries import secret_report
from sidewise.llm.secrets import find_secrets, may_contain_secrets, scan_secrets
from tests.llm.support import collect_by_id, documents, values

SECRET = "password = hunter2hunter2"
ACCESS_KEY = "AKIA" + "TESTONLY" * 2
DECODE_BUDGET = 10**7


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{ord(char):02X}" for char in text),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "base64": lambda text: base64.urlsafe_b64encode(text.encode()).decode(),
    "base64 gzip": lambda text: encode_base64(gzip.compress(text.encode(), mtime=0)),
    "base64 zlib": lambda text: encode_base64(zlib.compress(text.encode())),
    "base64 bzip2": lambda text: encode_base64(bz2.compress(text.encode())),
    "base64 xz": lambda text: encode_base64(lzma.compress(text.encode(), preset=0)),
    "base64 zstd": lambda text: encode_base64(zstandard.compress(text.encode())),
}
COMPRESSORS = {
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": zstandard.compress,
}


def passes_prefilter(text: str) -> bool:
    return may_contain_secrets(pa.array([text]))[0].as_py()


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            ["ToKen", "api_key", "ſecret", *"=: '\n😀", "abc012", ACCESS_KEY]
        )
    )
)
def test_plaintext_findings_match_regex_reference(parts):
    text = "".join(parts)
    spans = [
        finding[:3]
        for finding in find_secrets(text, DECODE_BUDGET)
        if not finding.codecs
    ]
    assert spans == find_reference_spans(text)
    assert passes_prefilter(text) or not spans


@settings(max_examples=150)
@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=4))
def test_decodes_nested_encodings_and_maps_spans_to_source(layers):
    # Repeat the secret's prefix so that no compressor stores the secret as plaintext in its stream.
    blob = SECRET[:14].ljust(20) * 5 + SECRET
    for layer in reversed(layers):
        blob = ENCODERS[layer](blob)
    findings = [
        f for f in find_secrets(f"é😀 {blob} end", DECODE_BUDGET) if f.kind == "assign"
    ]
    assert " ".join(layers) in [" ".join(finding.codecs) for finding in findings]
    assert all(
        3 <= finding.start < finding.end <= 3 + len(blob) for finding in findings
    )
    assert passes_prefilter(blob)


@pytest.mark.parametrize(
    ("before", "hidden", "after"),
    [
        ("a%20b?", "token%253Dabc%2531%25323", "&x"),
        ("x\n", "&#116;oken=abc&#x31;23", " y"),
        ("", "ｔｏｋｅｎ＝abc​123", ""),
        (
            encode_base64(b"a harmless start, "),
            encode_base64(b"token=abc123"),
            encode_base64(b" and more"),
        ),
        ("GET /v1/x/", encode_base64(b"token=abc123"), " HTTP"),
        ("", base64.encodebytes(b"token=abc123" * 10).decode().strip(), ""),
    ],
)
def test_spans_cover_exactly_the_encoded_secret(before, hidden, after):
    text = before + hidden + after
    assert [text[f.start : f.end] for f in find_secrets(text, DECODE_BUDGET)] == [
        hidden
    ]
    assert passes_prefilter(text)


def test_decoding_depth_is_unlimited():
    outermost = find_secrets("token%" + "25" * 300 + "3Dabc123", DECODE_BUDGET)[0]
    assert (outermost.kind, outermost.codecs) == ("assign", ["url"] * 301)


def test_search_terminates_when_layer_decodes_to_itself(monkeypatch):
    def decode_identity(text, _):
        yield DecodedSegment("quine", text, range(len(text)), range(1, len(text) + 1))

    monkeypatch.setattr(secrets, "unwrap", decode_identity)
    assert [finding.kind for finding in find_secrets(SECRET, DECODE_BUDGET)] == [
        "assign"
    ]


@pytest.mark.parametrize("codec", COMPRESSORS)
@pytest.mark.parametrize(
    "cut", [0, 5], ids=["in the last stream", "across two streams"]
)
def test_decompresses_all_concatenated_streams(codec, cut):
    filler = "a word passes. " * 20
    parts = [filler, filler + SECRET[:cut], f"{SECRET[cut:]} {filler}"]
    blob = encode_base64(b"".join(COMPRESSORS[codec](part.encode()) for part in parts))
    findings = [
        (finding.kind, finding.codecs) for finding in find_secrets(blob, DECODE_BUDGET)
    ]
    assert ("assign", ["base64", codec]) in findings


def test_decodes_trailing_data_after_stream():
    for trailing_data in (
        bytes(4) + bz2.compress(SECRET.encode()),
        ENCODERS["url"](SECRET).encode(),
    ):
        blob = encode_base64(gzip.compress(b"harmless ") + trailing_data)
        assert [finding.kind for finding in find_secrets(blob, DECODE_BUDGET)] == [
            "assign"
        ]


@pytest.mark.parametrize("codec", COMPRESSORS)
def test_oversized_layer_is_fully_scanned_and_decoded(codec):
    content = f"{'. ' * 500_000}{ACCESS_KEY} {ENCODERS['base64 gzip'](SECRET)}"
    findings = find_secrets(
        encode_base64(COMPRESSORS[codec](content.encode())), 100_000
    )
    inner_codecs = {f.kind: f.codecs[2:] for f in findings if f.codecs[1:2] == [codec]}
    assert inner_codecs == {"access": [], "assign": ["base64", "gzip"], "oversized": []}


def test_detects_secrets_across_chunk_boundaries():
    for offset in range(0, 12_000, 17):
        blob = ENCODERS["base64 gzip"](f"{' ' * offset}{ACCESS_KEY}".ljust(13_000))
        assert [finding.kind for finding in find_secrets(blob, 10_000)] == [
            "access",
            "oversized",
        ]


def test_reports_decompression_bombs_and_ignores_malformed_encodings():
    bomb = encode_base64(gzip.compress(b"z" * 3_000_000))
    malformed = (
        encode_base64(b"\x1f\x8b not a stream at all")
        + " %zz \\ud800 \\UFFFFFFFF &#99999999;"
    )
    docs = documents(f"{bomb} {ENCODERS['base64 gzip'](SECRET)}", malformed, None, "")
    scanned_df = scan_secrets(docs, free_chars=100_000)
    kinds = [
        [finding.kind for finding in findings]
        for findings in values(scanned_df, "findings")
    ]
    assert kinds == [["oversized", "assign"], [], [], []]


def test_secret_report_counts_and_hashes_plaintext_spans(spark, corpus, corpus_texts):
    rows = collect_by_id(secret_report(spark, corpus.path))
    for doc_id, text in corpus_texts.items():
        spans = find_reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert rows[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    assert any(row.n_assign for row in rows.values())
