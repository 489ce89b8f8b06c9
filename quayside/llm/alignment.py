"""Banded local sequence alignment (Smith and Waterman, 1981) around a given diagonal."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MATCH_SCORE = 2
_EDIT_SCORE = -1

# At this band size and above, vectorizing each row is faster than looping over its cells.
_WIDE_BAND_THRESHOLD = 24


class Alignment(NamedTuple):
    """A local alignment in which ``matched`` pattern items occur, in order, in ``text[start:end]``."""

    score: int
    matched: int
    start: int
    end: int


def align_in_band(
    pattern: Sequence, text: Sequence, diagonal: int, band: int
) -> Alignment:
    """Find the best alignment that keeps each ``pattern[i]`` within ``band`` positions of ``text[i + diagonal]``.

    Runs in O(len(pattern) * band) time, regardless of text length.
    """
    align = _align_by_cells if band < _WIDE_BAND_THRESHOLD else _align_by_rows
    return align(pattern, text, diagonal, band)


def _align_by_cells(
    pattern: Sequence, text: Sequence, diagonal: int, band: int
) -> Alignment:
    best = Alignment(0, 0, 0, 0)
    prev_cells: dict[int, tuple[int, int, int]] = {}
    for row, item in enumerate(pattern):
        cells = {}
        for column in range(
            max(0, row + diagonal - band), min(len(text), row + diagonal + band + 1)
        ):
            if text[column] == item:
                score, matched, start = prev_cells.get(column - 1, (0, 0, column))
                cells[column] = (score + _MATCH_SCORE, matched + 1, start)
                if score + _MATCH_SCORE > best.score:
                    best = Alignment(*cells[column], column + 1)
                continue
            neighbours = (
                prev_cells.get(column - 1),
                prev_cells.get(column),
                cells.get(column - 1),
            )
            score, matched, start = max(filter(None, neighbours), default=(0, 0, 0))
            if score + _EDIT_SCORE > 0:
                cells[column] = (score + _EDIT_SCORE, matched, start)
        prev_cells = cells
    return best


def _align_by_rows(
    pattern: Sequence, text: Sequence, diagonal: int, band: int
) -> Alignment:
    """Align with vectorized rows. Each cell packs (score, matches, start) into one integer, so larger is better."""
    offset = max(0, diagonal - band)
    codes = {item: code for code, item in enumerate(pattern)}
    window = np.array(
        [
            codes.get(item, -1)
            for item in text[offset : max(0, diagonal + band + len(pattern))]
        ]
    )
    match_unit = len(window) + 1
    score_unit = match_unit * (len(pattern) + 1)
    fits_int64 = (
        score_unit * (_MATCH_SCORE * len(pattern) - _EDIT_SCORE * match_unit) < 2**63
    )
    initial_cells = np.arange(match_unit, dtype=np.int64 if fits_int64 else object)
    gap_penalties = initial_cells * (_EDIT_SCORE * score_unit)

    best = Alignment(0, 0, 0, 0)
    cells = initial_cells.copy()
    for band_centre, item in enumerate(pattern, diagonal - offset):
        low = max(0, band_centre - band)
        high = min(len(window), band_centre + band + 1)
        if low >= high:
            continue
        edit_scores = (
            np.maximum(cells[low:high], cells[low + 1 : high + 1])
            + _EDIT_SCORE * score_unit
        )
        row = np.where(
            window[low:high] == codes[item],
            cells[low:high] + (_MATCH_SCORE * score_unit + match_unit),
            edit_scores,
        )
        row = (
            np.maximum.accumulate(row - gap_penalties[low:high])
            + gap_penalties[low:high]
        )
        cells[low + 1 : high + 1] = np.where(
            row >= score_unit, row, initial_cells[low + 1 : high + 1]
        )
        if (score := int(row.max()) // score_unit) > best.score:
            column = int(np.argmax(row >= score * score_unit))
            matched, start = divmod(int(row[column]) % score_unit, match_unit)
            best = Alignment(score, matched, offset + start, offset + low + column + 1)
    return best
