"""Secret scanning through nested encodings.

A worklist starts with the original text. Each dequeued layer is scanned, and every URL, Unicode,
base64 or compressed segment in it is decoded into a new layer, until no new layers appear. A layer
already seen at the same span is skipped, which breaks cycles and deduplicates paths that decode two
encodings in either order. Findings are mapped back, layer by layer, to the original text.
"""

import re
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from sidewise.llm.batches import make_arrow_udf
from sidewise.llm.decoding import (
    ENCODING_PREFILTERS,
    MIN_CHUNK_CHARS,
    DecodedSegment,
    unwrap,
)
from sidewise.llm.documents import ID, text_or_empty

OVERSIZED = "oversized"


class Rule(NamedTuple):
    """A secret detection rule: a regex and the minimum length of its ``value`` group."""

    kind: str
    pattern: re.Pattern
    min_length: int


ASSIGNMENT = Rule(
    "assign",
    re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        re.ASCII | re.IGNORECASE,
    ),
    6,
)
RULES = (
    ASSIGNMENT,
    Rule("access", re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 20),
    Rule("hex", re.compile(r"(?P<value>[0-9a-f][0-9a-f]{23,})"), 24),
)
_KIND_ORDER = {
    kind: i for i, kind in enumerate([*(rule.kind for rule in RULES), OVERSIZED])
}


class Finding(NamedTuple):
    """The code point offsets of a match and its secret value, and the codecs that encoded it."""

    kind: str
    start: int
    end: int
    value_start: int
    codecs: list[str]


_FINDINGS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "codecs": pa.list_(pa.string()),
        }
    )
)


def scan_secrets(
    docs: DataFrame, max_expansion: int = 16, free_chars: int = 8_000_000
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by start, then ``RULES`` order.

    Each ``Finding`` has offsets into the original text, with ``end`` exclusive. Its ``codecs`` are
    listed from outermost to innermost, and are empty for a plaintext secret.

    A text's decoded layers have a budget of ``free_chars`` plus ``max_expansion`` times its length.
    A segment that needs over half the remaining budget is still fully scanned and decoded, but
    separately, and in overlapping chunks if it was compressed. It is also reported as
    ``oversized``, because a nested compressed stream may not fit in one chunk.

    No shuffle is needed, and ids may be null or duplicated. Null or empty texts have no findings.
    """
    scan = partial(_scan_texts, max_expansion=max_expansion, free_chars=free_chars)
    return docs.select(
        ID, make_arrow_udf(scan, _FINDINGS)(text_or_empty()).alias("findings")
    )


def may_contain_secrets(texts: pa.Array) -> pa.Array:
    """Return a mask of the texts that a rule or decoder could match, in one vectorized pass."""
    rule_patterns = (
        f"(?i:{rule.pattern.pattern.replace('?P<value>', '')})" for rule in RULES
    )
    return pc.match_substring_regex(
        texts, "|".join([*rule_patterns, *ENCODING_PREFILTERS])
    )


def find_secrets(text: str, max_decoded_chars: int) -> list[Finding]:
    """Return the findings in one text, deduplicated across layers by keeping the outermost."""
    findings: dict[tuple, Finding] = {}
    root = _Layer(DecodedSegment("", text, (), ()), None)
    for layer, within_budget in _iter_layers(root, max_decoded_chars, set()):
        for finding in chain(
            layer.scan(), [] if within_budget else [layer.whole(OVERSIZED)]
        ):
            key = (finding.start, _KIND_ORDER[finding.kind], finding.end)
            if key not in findings or len(finding.codecs) < len(findings[key].codecs):
                findings[key] = finding
    return [findings[key] for key in sorted(findings)]


class _Layer(NamedTuple):
    """A decoded segment of a parent layer, or the original text if there is no parent."""

    decoded: DecodedSegment
    parent: "_Layer | None"

    def scan(self) -> Iterator[Finding]:
        for kind, pattern, min_length in RULES:
            for match in pattern.finditer(self.decoded.text):
                if len(match["value"]) >= min_length:
                    yield self.finding(kind, *match.span(), match.start("value"))

    def whole(self, kind: str) -> Finding:
        return self.finding(kind, 0, len(self.decoded.text), 0)

    def finding(self, kind: str, start: int, end: int, value_start: int) -> Finding:
        """Map a span of this layer to a finding with offsets into the original text."""
        layer, codecs = self, []
        while layer.parent:
            codec, _, starts, ends, _ = layer.decoded
            start = starts[start]
            end = ends[end - 1]
            value_start = starts[value_start]
            codecs.append(codec)
            layer = layer.parent
        return Finding(kind, int(start), int(end), int(value_start), codecs[::-1])


def _iter_layers(
    root: _Layer, budget: int, seen: set[tuple]
) -> Iterator[tuple[_Layer, bool]]:
    """Yield ``root`` and its nested layers, each with a flag for whether it fit the budget.

    A layer that does not fit is never queued. It is traversed immediately, with a separate budget
    of half the size. This bounds memory use and terminates on streams that expand indefinitely.
    """
    worklist, remaining = deque([root]), budget
    while worklist:
        layer = worklist.popleft()
        yield layer, layer is not root or root.parent is None
        for decoded in unwrap(layer.decoded.text, budget // 2):
            if not decoded.text:
                continue
            child = _Layer(decoded, layer)
            span = child.whole(decoded.codec)
            layer_key = (span.start, span.end, xxhash.xxh3_128_digest(decoded.text))
            if layer_key in seen:
                continue
            seen.add(layer_key)
            if not decoded.is_piece and len(decoded.text) <= remaining // 2:
                remaining -= len(decoded.text)
                worklist.append(child)
            elif budget >= MIN_CHUNK_CHARS:
                yield from _iter_layers(child, budget // 2, seen)
            else:
                yield child, False


def _scan_texts(texts: pa.Array, max_expansion: int, free_chars: int) -> pa.Array:
    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for row_index in pc.indices_nonzero(may_contain_secrets(texts)).to_pylist():
        text = texts[row_index].as_py()
        findings[row_index] = find_secrets(text, free_chars + max_expansion * len(text))
    return pa.array(findings, _FINDINGS)
