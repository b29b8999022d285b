"""Tests for the filtered license join against a brute-force comparison of blocks and templates."""

import math
import random
import re
from fractions import Fraction

import pytest

from sidewise.llm.license_templates import PHRASES, TEMPLATES, Template
from sidewise.llm.licenses import scan_licenses
from sidewise.llm.queries import license_report
from tests.llm.support import collect_by_id, documents, random_text
from tests.support import collect_sorted_rows


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_positions(text: str | None) -> list[tuple[int, str]]:
    words = words_of(text)
    return [
        (pos, phrase.label)
        for pos in range(len(words))
        for phrase in PHRASES
        if words[pos : pos + len(phrase.text.split())] == phrase.text.split()
    ]


def all_matching_blocks(texts: list[str], templates: list[Template], threshold: str):
    for doc_id, words in enumerate(map(words_of, texts)):
        for template_id, template in enumerate(templates):
            template_words = words_of(template.text)
            min_containment = 1 if template.verbatim else Fraction(threshold)
            stride = math.ceil(len(template_words) / min_containment)
            for start in range(0, len(words), stride):
                overlap = set(template_words) & set(words[start : start + 2 * stride])
                if len(overlap) >= min_containment * len(set(template_words)):
                    yield doc_id, template_id, start, len(overlap) / len(
                        set(template_words)
                    )


@pytest.mark.parametrize("threshold", ["0.5", "0.8"])
def test_filtered_join_matches_brute_force(threshold):
    rng = random.Random(0)

    def add_noise(template: Template) -> str:
        return " ".join(
            word if rng.random() < 0.8 else "x" for word in template.text.split()
        )

    texts = [" ".join(map(add_noise, rng.choices(TEMPLATES, k=4))) for _ in range(60)]
    matches = scan_licenses(documents(*texts), threshold=float(threshold)).matches
    expected = sorted(all_matching_blocks(texts, TEMPLATES, threshold))
    assert (
        collect_sorted_rows(matches, "doc_id", "template", "block_start", "containment")
        == expected
    )
    assert len(expected) > 200


def test_labels_notices_regardless_of_formatting_and_position():
    texts_and_labels = [
        (
            random_text(0, 50_000)
            + "\nLicensed under the\n# APACHE licence, version 2.0",
            ["apache-2.0"],
        ),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved.",
            ["cc-by", "cc-by-nc", "reserved"],
        ),
        ("Released under the ACME License", []),
        ("reserved rights, all", []),
        ("", []),
        (None, []),
    ]
    texts, labels = zip(*texts_and_labels)
    rows = collect_by_id(scan_licenses(documents(*texts)).summary()).values()
    assert [row.labels for row in rows] == list(labels)
    assert [row.score for row in rows] == [7 / 8, 1, 0, 0, 0, 0]


def test_every_template_matches_its_own_text():
    scan = scan_licenses(documents(*(template.text for template in TEMPLATES)))
    for template, row in zip(TEMPLATES, collect_by_id(scan.summary()).values()):
        assert template.label in row.labels


def test_reports_each_phrase_occurrence_once():
    rng = random.Random(1)
    parts = [
        "cc",
        "CC-BY",
        "by",
        "all rights",
        "reserved",
        "general public",
        "license",
        "É",
        "ccé",
    ]
    texts = ["cc by " * 3000, *(" ".join(rng.choices(parts, k=40)) for _ in range(40))]
    for text, row in zip(
        texts, collect_by_id(scan_licenses(documents(*texts)).summary()).values()
    ):
        assert row.phrase_starts == [pos for pos, _ in find_phrase_positions(text)]


def test_license_report_counts_words_and_phrases(spark, corpus, corpus_texts):
    rows = collect_by_id(license_report(spark, corpus.path))
    for doc_id, text in corpus_texts.items():
        label_by_pos = dict(find_phrase_positions(text))
        bounds = min(label_by_pos, default=None), max(label_by_pos, default=None)
        labels = ",".join(sorted(set(label_by_pos.values())))
        assert rows[doc_id][1:6] == (
            len(words_of(text)),
            len(label_by_pos),
            *bounds,
            labels,
        )
        assert set(label_by_pos.values()) <= set(rows[doc_id].labels.split(","))
        assert ("mit" in rows[doc_id].labels) == (
            "Released under the MIT License" in text
        )
