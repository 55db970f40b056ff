"""Tests for the license scan against brute-force phrase matching."""

import random
import re

import pytest

from rollbook.llm import queries
from rollbook.llm.license_templates import TEMPLATES, LicenseTemplate
from rollbook.llm.licenses import scan_licenses
from tests.llm.corpora import (
    edge_case_documents,
    make_documents_df,
    generate_prose,
    read_documents,
)
from tests.support import assert_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

EDGE_CASE_TEXTS = [
    "cc by CC-BY cc\ncc_by by cc",
    "ALL RIGHTS\n\nRESERVED",
    "rights reserved all rights",
    "all rights éreserved, all\u00a0rights reserved, general public licenses",
    "cc by " * 20_000,
]


def brute_force(data):
    for doc_id, text, _ in data:
        words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        matches = [
            (pos, label)
            for phrase, label in PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        ]
        positions = [pos for pos, _ in matches]
        labels = ",".join(sorted({x for _, x in matches}))
        bounds = min(positions, default=None), max(positions, default=None)
        yield doc_id, len(words), len(matches), *bounds, labels


def notices(spark, texts, **options):
    docs = make_documents_df(
        spark, [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
    )
    return [
        row.notices
        for row in scan_licenses(docs, **options).orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize(
    "data",
    [edge_case_documents() + [(9, text, "s") for text in EDGE_CASE_TEXTS], []],
    ids=["awkward", "empty"],
)
def test_report_matches_brute_force_on_edge_cases(spark, tmp_path, data):
    make_documents_df(spark, data).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.license_report(spark, str(tmp_path))
    assert_rows(report.drop("labels", "score"), brute_force(data))


def test_report_matches_brute_force_on_sample_data(spark, sample):
    folder = sample / "sf0.01"
    report = queries.license_report(spark, str(folder))
    assert_rows(report.drop("labels", "score"), brute_force(read_documents(folder)))
    for row in report.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_detects_every_template_embedded_in_prose(spark):
    texts = [
        f"{generate_prose(1, 30)} {template.text.upper()} {generate_prose(2, 30)}"
        for template in TEMPLATES
    ]
    for template, doc_notices in zip(TEMPLATES, notices(spark, texts), strict=True):
        assert (template.label, 1.0) in {
            (notice.label, notice.score) for notice in doc_notices
        }


@pytest.mark.parametrize("anchors", [1, 3])
def test_requires_key_phrases_near_their_expected_offsets(spark, anchors):
    notice = "shared under the Quiet Owl terms, issue 7"
    template = LicenseTemplate("own", notice, ("Quiet Owl", "issue 7"))
    texts = [
        "Quiet Owl general terms, issue 7",
        "shared under the Quiet Owl terms, issue 8",
        "shared under the Owl Quiet terms, issue 7",
        "shared under the Quiet Owl terms, and much later on in issue 7",
    ]
    actual = notices(spark, texts, templates=[template], anchors=anchors)
    assert actual == [[(0, "own", 5 / 8)], [], [], []]


def expected_notices(text, tolerance=4):
    """Yield the expected notices by matching every template at every word position."""

    def tokenize(value):
        return re.findall(WORD_PATTERN, value.encode().lower().decode())

    def find_positions(phrase, words):
        return [
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        ]

    words = tokenize(text)
    for label, template_text, phrases in TEMPLATES:
        template_words, phrases = tokenize(template_text), [
            tokenize(phrase) for phrase in phrases or [template_text]
        ]
        for pos in find_positions(phrases[0], words):
            start = pos - find_positions(phrases[0], template_words)[0]
            shifts = [
                [
                    n - start - find_positions(p, template_words)[0]
                    for n in find_positions(p, words)
                ]
                for p in phrases
            ]
            if all(
                any(abs(shift) <= tolerance for shift in phrase_shifts)
                for phrase_shifts in shifts
            ):
                window = words[
                    max(start - tolerance, 0) : start + len(template_words) + tolerance
                ]
                yield pos, label, len(set(template_words) & set(window)) / len(
                    set(template_words)
                )


@pytest.mark.parametrize("weights", [None, {}], ids=["counted", "given"])
def test_scan_matches_brute_force_on_corrupted_notices(spark, weights):
    rng, texts = random.Random(6), []
    for _ in range(150):
        words = " ".join(template.text for template in rng.sample(TEMPLATES, 3)).split()
        # Deliberately corrupt the notices by deleting and inserting words.
        edits = [
            rng.choices([[], [word], [word, "um"]], [1, 16, 2])[0] for word in words
        ]
        texts.append(" ".join(word for edit in edits for word in edit))
    expected = [sorted(expected_notices(text)) for text in texts]
    assert notices(spark, texts, weights=weights) == expected


def test_versions_and_spdx_tags_get_specific_labels(spark):
    labels_by_text = {
        "Affero General Public License, version 1": {"gpl"},
        "GNU Affero General Public License version 3": {"gpl", "agpl-3.0"},
        "// SPDX-License-Identifier: GPL-3.0-or-later": {"gpl-3.0"},
        "# SPDX-License-Identifier: BSD-3-Clause": {"bsd"},
        "a Creative Commons Attribution 4.0 International License": {"cc-by-4.0"},
    }
    actual = [
        {notice.label for notice in doc_notices}
        for doc_notices in notices(spark, labels_by_text)
    ]
    assert actual == list(labels_by_text.values())


def test_rejects_template_missing_its_key_phrases(spark):
    with pytest.raises(ValueError, match="lacks"):
        notices(spark, [], templates=[LicenseTemplate("own", "some text", ("other",))])
