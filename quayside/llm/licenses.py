"""Detect license texts and notices in documents, tolerating differences in formatting, case and occasional words.

Texts are tokenized into terms and matched against a broadcast template index. A banded alignment around each candidate
start position gives the template's coverage and span. No shuffle is required.

Short templates use every term as a seed, so no passage that the alignment would accept is missed. Long templates use
winnowing fingerprints of their characters (Schleimer, Wilkerson and Aiken, 2003), and one shared fingerprint is enough.
A candidate is pruned only if it lacks a required phrase or has too few template terms to reach the minimum coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayside.llm.alignment import Alignment, align_in_band
from quayside.llm.batches import with_kernel_columns
from quayside.llm.license_texts import LicenseTemplate
from quayside.llm.words import (
    HASH_MULTIPLIER,
    TERM_PATTERN,
    TokenizedTexts,
    split_terms,
    string_bytes,
)

MIN_COVERAGE = 0.75
MAX_TEMPLATE_CHARACTERS = 8 * 1024**2

# A text and a template that share _GRAM + _WINDOW - 1 consecutive characters are guaranteed to share a fingerprint.
_GRAM = 8
_WINDOW = 8

# In templates with up to this many terms, a few changed words can invalidate every fingerprint.
_SHORT_TERMS = 256

_MATCHES = (
    "licenses array<struct<license: string, start: int, end: int, coverage: double>>"
)


class _CompiledTemplate(NamedTuple):
    """A tokenized template. ``seeds`` maps each seed (a term or a fingerprint) to its term positions."""

    license: str
    terms: list[str]
    counts: Counter[str]
    required: list[str]
    seeds: dict[str | int, list[int]]


class _TemplateIndex(NamedTuple):
    """Compiled templates. For each one, ``codes`` holds the ``vocabulary`` indices of the terms in its ``counts``."""

    patterns: list[_CompiledTemplate]
    vocabulary: list[str]
    codes: list[np.ndarray]


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add a ``licenses`` column with one ``(license, start, end, coverage)`` per template match, ordered by position.

    Coverage is the fraction of the template's terms that matched. Spans are end-exclusive code point offsets.
    Overlapping matches are resolved by alignment score, then by template order. Null and empty texts have no matches.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "These templates are too large to broadcast together; scan for them in several calls."
        )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        tuple(_build_index(templates))
    )
    return with_kernel_columns(
        docs,
        lambda texts: (
            _scan(texts, _TemplateIndex(*broadcast_index.value), min_coverage),
        ),
        _MATCHES,
    )


def winnow(terms: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum k-gram hash and starting byte offset of each window, collapsing consecutive duplicates.

    Windows that cross a text boundary are excluded, so a text's fingerprints do not depend on adjacent texts.
    """
    offsets, term_bytes = string_bytes(terms.flat)
    padded = np.concatenate([term_bytes, np.zeros(_GRAM + _WINDOW, dtype=np.uint8)])
    kgrams = np.ndarray(len(term_bytes) + _WINDOW - 1, "<u8", padded, strides=(1,))
    min_hashes = ((kgrams * HASH_MULTIPLIER) >> np.uint64(32)).astype(np.uint32)
    for level in range(_WINDOW.bit_length() - 1):
        min_hashes = np.minimum(min_hashes[: -(1 << level)], min_hashes[1 << level :])
    is_selected = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1], [True]])
    text_offsets = offsets[terms.bounds]
    is_selected[text_offsets] = True
    cross_boundary_starts = text_offsets[1:, None] - np.arange(1, _GRAM + _WINDOW - 1)
    is_selected[cross_boundary_starts[cross_boundary_starts >= 0]] = False
    positions = np.flatnonzero(is_selected[: len(term_bytes)])
    return min_hashes[positions], positions


def _compute_fingerprints(terms: list[str]) -> list[tuple[int, int]]:
    """Return ``(starting term position, fingerprint)`` pairs for a single text."""
    tokenized = TokenizedTexts(
        pa.array(terms, pa.large_string()), np.array([0, len(terms)])
    )
    fingerprints, byte_offsets = winnow(tokenized)
    term_positions = (
        np.searchsorted(string_bytes(tokenized.flat)[0], byte_offsets, side="right") - 1
    )
    return list(zip(term_positions.tolist(), fingerprints.tolist(), strict=True))


def _get_text_terms(terms: TokenizedTexts, text_idx: int) -> list[str]:
    return (
        terms.flat[terms.bounds[text_idx] : terms.bounds[text_idx + 1]]
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _join_terms(terms: Sequence[str]) -> str:
    return f" {' '.join(terms)} "


def _build_index(templates: Sequence[LicenseTemplate]) -> _TemplateIndex:
    compiled_templates = []
    vocabulary = {}
    term_ids = []
    for template in templates:
        terms = _get_text_terms(split_terms(pa.array([template.text])), 0)
        fingerprints = _compute_fingerprints(terms)
        if not fingerprints:
            raise ValueError(
                f"A template needs {_GRAM + _WINDOW - 1} letters or digits: {template.text!r}"
            )
        seeds = {}
        for position, seed in (
            enumerate(terms) if len(terms) <= _SHORT_TERMS else fingerprints
        ):
            seeds.setdefault(seed, []).append(position)
        required = [
            _join_terms(_get_text_terms(split_terms(pa.array([phrase])), 0))
            for phrase in template.required
        ]
        counts = Counter(terms)
        compiled_templates.append(
            _CompiledTemplate(template.license, terms, counts, required, seeds)
        )
        term_ids.append(
            np.array([vocabulary.setdefault(term, len(vocabulary)) for term in counts])
        )
    return _TemplateIndex(compiled_templates, list(vocabulary), term_ids)


def _scan(
    texts: pa.Array, index: _TemplateIndex, min_coverage: float
) -> list[list[tuple]]:
    terms = split_terms(texts)
    results = [[] for _ in range(len(texts))]
    for text_idx, candidates in _find_candidate_templates(
        terms, index, min_coverage
    ).items():
        text_terms = _get_text_terms(terms, text_idx)
        normalized_text = _join_terms(text_terms)
        matches = _drop_overlapping_matches(
            (alignment, template_idx)
            for template_idx in candidates
            if _contains_required_phrases(
                normalized_text, index.patterns[template_idx].required
            )
            for alignment in _find_matches(
                text_terms, index.patterns[template_idx], min_coverage
            )
        )
        term_spans = (
            [match.span() for match in TERM_PATTERN.finditer(texts[text_idx].as_py())]
            if matches
            else []
        )
        for alignment, template_idx in matches:
            template = index.patterns[template_idx]
            start = term_spans[alignment.start][0]
            end = term_spans[alignment.end - 1][1]
            results[text_idx].append(
                (template.license, start, end, alignment.matched / len(template.terms))
            )
    return results


def _find_candidate_templates(
    terms: TokenizedTexts, index: _TemplateIndex, min_coverage: float
) -> dict[int, list[int]]:
    """Map each text's index to the templates whose bag-of-words overlap with it reaches ``min_coverage``."""
    term_ids = (
        pc.index_in(terms.flat, pa.array(index.vocabulary, terms.flat.type))
        .fill_null(-1)
        .to_numpy()
    )
    in_vocab = term_ids >= 0
    postings, counts = np.unique(
        term_ids[in_vocab].astype(np.int64) << 32 | terms.owners()[in_vocab],
        return_counts=True,
    )
    offsets = np.searchsorted(postings >> 32, np.arange(len(index.vocabulary) + 1))
    candidates = defaultdict(list)
    for template_idx, (template, template_term_ids) in enumerate(
        zip(index.patterns, index.codes, strict=True)
    ):
        doc_freqs = offsets[template_term_ids + 1] - offsets[template_term_ids]
        posting_indices = np.arange(doc_freqs.sum()) + np.repeat(
            offsets[template_term_ids + 1] - np.cumsum(doc_freqs), doc_freqs
        )
        clipped_counts = np.minimum(
            counts[posting_indices],
            np.repeat(list(template.counts.values()), doc_freqs),
        )
        overlap = np.bincount(postings[posting_indices] & 0xFFFFFFFF, clipped_counts)
        for text_idx in np.flatnonzero(
            overlap >= _min_matched_terms(template, min_coverage)
        ).tolist():
            candidates[text_idx].append(template_idx)
    return candidates


def _min_matched_terms(template: _CompiledTemplate, min_coverage: float) -> float:
    return max(1, min_coverage * len(template.terms))


def _find_matches(
    terms: list[str], template: _CompiledTemplate, min_coverage: float
) -> Iterator[Alignment]:
    """Yield the matches of one template. Each is masked once found, so it cannot hide others or be aligned twice."""
    length = len(template.terms)
    min_matched = _min_matched_terms(template, min_coverage)
    band = 2 + length // 5
    if length <= _SHORT_TERMS:
        diagonals = _find_diagonals_by_terms(terms, template, band, min_matched)
    else:
        diagonals = _find_diagonals_by_fingerprints(terms, template, band)
    remaining_terms = list(terms)
    for diagonal in diagonals:
        while _could_match(
            remaining_terms[max(0, diagonal - band) : diagonal + band + length],
            template,
            min_matched,
        ):
            alignment = align_in_band(template.terms, remaining_terms, diagonal, band)
            passage = remaining_terms[alignment.start : alignment.end]
            if alignment.matched < min_matched or not _contains_required_phrases(
                _join_terms(passage), template.required
            ):
                break
            remaining_terms[alignment.start : alignment.end] = [""] * len(passage)
            yield alignment


def _could_match(
    passage: list[str], template: _CompiledTemplate, min_matched: float
) -> bool:
    return (
        _contains_required_phrases(_join_terms(passage), template.required)
        and (template.counts & Counter(passage)).total() >= min_matched
    )


def _contains_required_phrases(passage: str, required: list[str]) -> bool:
    return all(phrase in passage for phrase in required)


def _find_diagonals_by_terms(
    terms: list[str], template: _CompiledTemplate, band: int, min_matched: float
) -> list[int]:
    """Return all diagonals whose band has at least ``min_matched`` matching template terms, most matches first."""
    positions_by_term = defaultdict(list)
    for text_pos, term in enumerate(terms):
        if term in template.seeds:
            positions_by_term[term].append(text_pos)
    offset = len(template.terms) + band
    band_votes, diagonal_votes = np.zeros(
        (2, offset + len(terms) + band), dtype=np.int32
    )
    for term, positions in positions_by_term.items():
        shifted_positions = np.array(positions) + offset
        band_mask = np.zeros(len(band_votes), dtype=bool)
        np.lib.stride_tricks.sliding_window_view(
            band_mask, 2 * band + 1, writeable=True
        )[shifted_positions - band] = True
        band_positions = np.flatnonzero(band_mask)
        for template_pos in template.seeds[term]:
            diagonal_votes[shifted_positions - template_pos] += 1
            band_votes[band_positions - template_pos] += 1
    candidates = np.flatnonzero(band_votes >= min_matched)
    return (
        candidates[np.lexsort((-diagonal_votes[candidates], -band_votes[candidates]))]
        - offset
    ).tolist()


def _find_diagonals_by_fingerprints(
    terms: list[str], template: _CompiledTemplate, band: int
) -> Iterator[int]:
    """Yield diagonals, most votes first, whose bands together cover every fingerprint shared with the template."""
    votes = Counter(
        text_pos - template_pos
        for text_pos, seed in _compute_fingerprints(terms)
        for template_pos in template.seeds.get(seed, ())
    )
    for diagonal in sorted(votes, key=lambda diagonal: (-votes[diagonal], diagonal)):
        if diagonal in votes:
            for neighbor in range(diagonal - band, diagonal + band + 1):
                votes.pop(neighbor, None)
            yield diagonal


def _drop_overlapping_matches(
    matches: Iterator[tuple[Alignment, int]],
) -> list[tuple[Alignment, int]]:
    selected = []
    for alignment, template_idx in sorted(
        matches, key=lambda match: (-match[0].score, match[1], match[0].start)
    ):
        insert_idx = bisect_left(
            selected, alignment.end, key=lambda match: match[0].start
        )
        if insert_idx == 0 or selected[insert_idx - 1][0].end <= alignment.start:
            selected.insert(insert_idx, (alignment, template_idx))
    return selected
