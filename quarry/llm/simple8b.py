"""Word-aligned integer coding: as many values per 64-bit word as their width allows.

The top 4 bits of a word select how many values its other 60 bits hold and
how wide each is.  A value of 60 bits or more stands in a list of escapes
beside the words, and its word holds the place in that list.
"""

from __future__ import annotations

import numpy as np

# Values per word and bits per value, by selector; 1 marks an escape.
ESCAPE = 1
COUNTS = np.array([240, 1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def _selectors(values: np.ndarray) -> np.ndarray:
    """For a word that starts at each value: the selector that holds most values."""
    width = np.zeros(len(values) + COUNTS[0], np.uint8)
    width[: len(values)] = np.frexp(values.astype(np.float64))[1]
    n = len(values)
    best = np.where(width[:n] > 60, ESCAPE, len(COUNTS) - 1).astype(np.uint8)
    widest, count = width, 1
    for selector in range(len(COUNTS) - 2, -1, -1):
        if selector == ESCAPE:
            continue
        while count < COUNTS[selector]:
            step = min(count, COUNTS[selector] - count)
            widest = np.maximum(widest[: len(widest) - step], widest[step:])
            count += step
        best[widest[:n] <= WIDTHS[selector]] = selector
    return best


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned values as (words, escapes), both 64 bits wide."""
    values = values.astype(np.uint64)
    best = _selectors(values)
    steps, starts, at, n = COUNTS[best].tolist(), [], 0, len(values)
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([values, np.zeros(COUNTS[0], np.uint64)])
    for selector in np.unique(chosen):
        if selector in (0, ESCAPE):
            continue
        rows = np.flatnonzero(chosen == selector)
        for k in range(COUNTS[selector]):
            words[rows] |= padded[starts[rows] + k] << np.uint64(k * WIDTHS[selector])
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, values[starts[escaped]]


def decode(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values held by ``words``."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    starts = np.cumsum(COUNTS[chosen]) - COUNTS[chosen]
    values = np.zeros(n + COUNTS[0], np.uint64)
    for selector in np.unique(chosen):
        if selector == 0:
            continue
        rows = np.flatnonzero(chosen == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            found = (words[rows] >> np.uint64(k * WIDTHS[selector])) & mask
            values[starts[rows] + k] = escapes[found] if selector == ESCAPE else found
    return values[:n]
