"""Tests for winnowing, banded alignment and the license scan built on them."""

from importlib.resources import files
from random import Random

import pyarrow as pa
import pytest

from quayside.llm import alignment, licenses
from quayside.llm.alignment import align_in_band
from quayside.llm.license_texts import LicenseTemplate, build_standard_templates
from quayside.llm.licenses import winnow, with_licenses
from quayside.llm.words import split_terms
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, tokenize

TEMPLATES = build_standard_templates()


def compute_fingerprints(*texts: str) -> list[int]:
    return winnow(split_terms(pa.array(texts)))[0].tolist()


def test_shared_15_letter_substring_produces_shared_fingerprint():
    for seed in range(200):
        shared = "".join(Random(seed).choices("abcdefgh", k=15))
        (fingerprint,) = compute_fingerprints(shared)
        assert fingerprint in compute_fingerprints(
            f"{generate_text(seed, 9)}{shared[:4].upper()}, {shared[4:]}{generate_text(-seed, 9)}"
        )


def test_fingerprints_are_independent_of_other_texts_in_batch():
    texts = [
        generate_text(1, 30),
        "",
        "short",
        "a" * 40,
        "a" * 40,
        generate_text(2, 5),
        "",
    ]
    assert compute_fingerprints(*texts) == [
        fingerprint for text in texts for fingerprint in compute_fingerprints(text)
    ]


def test_wide_band_matches_full_alignment_score():
    random = Random(7)
    for _ in range(300):
        pattern, text = random.choices("abc", k=8), random.choices("abcd", k=14)
        scores = [[0] * (len(text) + 1) for _ in range(len(pattern) + 1)]
        for row, pattern_char in enumerate(pattern):
            for col, text_char in enumerate(text):
                diagonal_score = scores[row][col] + (
                    2 if pattern_char == text_char else -1
                )
                scores[row + 1][col + 1] = max(
                    0,
                    diagonal_score,
                    scores[row][col + 1] - 1,
                    scores[row + 1][col] - 1,
                )
        assert align_in_band(pattern, text, diagonal=3, band=20).score == max(
            map(max, scores)
        )
    assert align_in_band("abcd", "ab..cd", diagonal=0, band=2) == (6, 4, 0, 6)
    assert align_in_band("abcd", "ab..cd", diagonal=0, band=1) == (4, 2, 0, 2)


def test_every_template_matches_its_license_with_full_coverage(spark):
    prefix = "😀 " + generate_text(1, 50) + "\n"
    suffix = "\n" + generate_text(2, 50)
    passages = [
        template.text.rstrip("./").upper().replace("\n", "\n * ")
        for template in TEMPLATES
    ]
    result_df = with_licenses(
        documents(spark, enumerate(prefix + passage + suffix for passage in passages)),
        TEMPLATES,
    )
    expected = [
        [(TEMPLATES[i].license, len(prefix), len(prefix + text), 1.0)]
        for i, text in enumerate(passages)
    ]
    assert_rows(result_df.drop("text"), enumerate(expected))


def test_coverage_is_fraction_of_template_matched(spark):
    terms = tokenize(TEMPLATES[0].text, "[a-z]+")
    reworded = " ".join(
        [
            *terms[:20],
            "as",
            "we",
            "said",
            *terms[20:40],
            *terms[45:60],
            "blue",
            *terms[61:],
        ]
    )
    distant_notices = (
        f"All rights reserved. {generate_text(1, 40_000)} Licensed under CC BY-NC 4.0."
    )
    cases = [
        (reworded, [("MIT", (len(terms) - 6) / len(terms))]),
        (" ".join(terms[:40]), []),
        ("Released under the MIT License. " * 3, [("MIT", 0.8)] * 3),
        ("Licensed under the Zlib License. No rights reserved.", []),
        (distant_notices, [("LicenseRef-Reserved", 1.0), ("CC-BY-NC-4.0", 1.0)]),
        *[(text, []) for text in EDGE_CASE_TEXTS],
    ]
    result_df = with_licenses(
        documents(spark, enumerate(text for text, _ in cases)), TEMPLATES
    ).orderBy("doc_id")
    actual = [
        [(match.license, match.coverage) for match in row.licenses]
        for row in result_df.collect()
    ]
    assert actual == [matches for _, matches in cases]


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="15 letters"):
        with_licenses(documents(spark, []), [LicenseTemplate("MIT", "MIT License")])


def test_spdx_tags_and_urls_match_only_their_own_license(spark):
    cases = [
        ("// SPDX-License-Identifier: LGPL-2.1-or-later\nint main() {}", ["LGPL-2.1"]),
        ("# SPDX-License-Identifier: Zlib", []),
        (
            '<a rel="license" href="https://creativecommons.org/licenses/by-nc-sa/3.0/de/">',
            ["CC-BY-NC-SA-3.0"],
        ),
        (
            "See creativecommons.org/publicdomain/zero/1.0/ and creativecommons.org/licenses/",
            ["CC0-1.0"],
        ),
    ]
    result_df = with_licenses(
        documents(spark, enumerate(text for text, _ in cases)), TEMPLATES
    )
    assert_rows(result_df.select("text", "licenses.license"), cases)


def test_scan_runs_one_alignment_per_notice(monkeypatch):
    calls = []
    monkeypatch.setattr(
        licenses, "align_in_band", lambda *args: calls.append(1) or align_in_band(*args)
    )
    notices = "".join(
        f"Photo {i} is licensed under CC BY-SA 4.0. {generate_text(i, 5)}\n"
        for i in range(500)
    )
    (matches,) = licenses._scan(
        pa.array([notices]), licenses._build_index(TEMPLATES), licenses.MIN_COVERAGE
    )
    assert [match[0] for match in matches] == ["CC-BY-SA-4.0"] * 500
    assert len(calls) == 500


def test_detects_short_notices_after_any_verb_and_at_end_of_text(spark):
    cases = [
        (
            "Content is available under CC BY-SA 4.0 unless otherwise noted.",
            [("CC-BY-SA-4.0", 21, 39, 6 / 7)],
        ),
        (
            "It is distributed under the CC BY 4.0 license.",
            [("CC-BY-4.0", 18, 37, 5 / 6)],
        ),
        ("under CC BY 2.0", [("CC-BY-2.0", 0, 15, 5 / 6)]),
        ("CC BY 2.0", []),
    ]
    result_df = with_licenses(
        documents(spark, enumerate(text for text, _ in cases)), TEMPLATES
    )
    assert_rows(result_df.select("text", "licenses"), cases)


def matches_at_any_offset(template: LicenseTemplate, terms: list[str]) -> bool:
    pattern = tokenize(template.text, "[a-z0-9]+")
    required = [
        f" {' '.join(tokenize(phrase, '[a-z0-9]+'))} " for phrase in template.required
    ]
    band = 2 + len(pattern) // 5
    for diagonal in range(-len(pattern) - band, len(terms) + band):
        aligned = align_in_band(pattern, terms, diagonal, band)
        passage = f" {' '.join(terms[aligned.start : aligned.end])} "
        if aligned.matched >= licenses.MIN_COVERAGE * len(pattern) and all(
            phrase in passage for phrase in required
        ):
            return True
    return False


def test_scan_matches_exhaustive_alignment():
    # The notices are synthetic and deliberately corrupted.
    random = Random(3)
    mismatches = []
    num_accepted = 0
    for template in (template for template in TEMPLATES if len(template.text) < 300):
        texts = []
        for _ in range(12):
            terms = tokenize(template.text, "[a-z0-9]+")
            terms[0] = random.choice([terms[0], "available", "distributed", "shared"])
            for _ in range(random.randrange(2 + len(terms) // 3)):
                pos = random.randrange(len(terms))
                terms[pos : pos + random.randrange(2)] = random.choices(
                    ["the", "x", "under"], k=random.randrange(3)
                )
            prefix, suffix = (
                random.choices(["see", "the", "by", "4"], k=random.randrange(4))
                for _ in range(2)
            )
            texts.append(" ".join([*prefix, *terms, *suffix]))
        scan_results = licenses._scan(
            pa.array(texts), licenses._build_index([template]), licenses.MIN_COVERAGE
        )
        for text, matches in zip(texts, scan_results, strict=True):
            should_match = matches_at_any_offset(template, text.split())
            num_accepted += should_match
            if bool(matches) != should_match:
                mismatches.append(text)
    assert num_accepted > 300
    assert (
        not mismatches
    ), f"{len(mismatches)} texts differ, where alignment accepts {num_accepted}"


def scan_licenses(*texts: str) -> list[list[tuple]]:
    return licenses._scan(
        pa.array(texts), licenses._build_index(TEMPLATES), licenses.MIN_COVERAGE
    )


def read_legal_text(name: str) -> str:
    return (files("quayside.llm") / "legal_texts" / f"{name}.txt").read_text(
        encoding="utf-8"
    )


@pytest.mark.parametrize(
    "name",
    ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"],
)
def test_full_license_is_single_match_despite_long_insertion(name):
    terms = tokenize(read_legal_text(name), "[a-z0-9]+")
    # The inserted words are synthetic.
    texts = [
        " ".join(terms),
        " ".join([*terms[:600], generate_text(1, 150), *terms[600:]]),
    ]
    assert scan_licenses(*texts) == [[(name, 0, len(text), 1.0)] for text in texts]


def test_detects_full_license_with_every_fifth_word_changed():
    # The license text is deliberately corrupted for this test.
    terms = tokenize(read_legal_text("LGPL-3.0"), "[a-z0-9]+")
    ((match,),) = scan_licenses(
        " ".join(
            "xx" if i % 5 == 1 and i > 120 else term for i, term in enumerate(terms)
        )
    )
    assert (match[0], match[3]) == ("LGPL-3.0", pytest.approx(0.82, abs=0.01))


def test_disclaimer_matches_only_as_part_of_its_license():
    full_text = max(
        (template.text for template in TEMPLATES if template.license == "MIT"), key=len
    )
    assert scan_licenses(
        full_text, full_text[full_text.index("THE SOFTWARE IS PROVIDED") :]
    ) == [[("MIT", 0, len(full_text) - 1, 1.0)], []]


def test_row_wise_alignment_matches_cell_wise_alignment():
    random = Random(8)
    for _ in range(500):
        pattern = random.choices("abc", k=20)
        text = random.choices("abcd", k=random.randrange(40))
        args = (pattern, text, random.randint(-30, 45), random.randrange(12))
        by_rows = alignment._align_by_rows(*args)
        by_cells = alignment._align_by_cells(*args)
        assert (by_rows.score, by_rows.end) == (by_cells.score, by_cells.end)
