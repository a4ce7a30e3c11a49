"""Words and their hashes for whole Arrow columns, without a Python loop per word.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  A word's hash is a polynomial over its bytes modulo
2**64, read off running sums, so that a column is hashed in a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


CODES = {lower: _byte_codes(lower) for lower in (False, True)}


@lru_cache(maxsize=1)
def _powers(exponent: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << exponent
    up, down = np.full(n, _BASE), np.full(n, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each text starts (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] and offsets[-1] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (one more entry at the end)."""
    word = ~WHITE_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    edge = cut.copy()
    edge[1:-1] |= word[1:] != word[:-1]
    starts = np.flatnonzero(edge[:-1] & word)
    ends = np.flatnonzero(edge[1:] & word) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _hash_slice(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_bounds(data, offsets)
    up, down = _powers(max(SLICE_BYTES.bit_length(), int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), first


def word_hashes(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a text column, and each text's first word.

    ``lower`` folds the letters A to Z.  Texts are hashed in slices of about
    ``SLICE_BYTES``, so memory follows the largest text and not the column.
    """
    data, offsets = text_bytes(texts)
    hashes, firsts, done, at = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0, 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        found, first = _hash_slice(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], CODES[lower])
        hashes.append(found)
        firsts.append(first[1:] + done)
        done += len(found)
        at = to
    return np.concatenate(hashes), np.concatenate(firsts)


def run_hashes(hashes: np.ndarray, first: np.ndarray, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words that lies in one text, and the run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    factors = np.random.default_rng([length, seed]).integers(1, 1 << 63, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if length <= 8:
        value = np.zeros(n, np.uint64)
        for k in range(length):
            value = value * factors[0] + hashes[k : k + n]
    else:
        up = np.full(len(hashes), factors[0])
        up[0] = 1
        up = np.cumprod(up, dtype=np.uint64)
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes * factors[1]) * up, out=total[1:])
        down = np.full(n, np.uint64(pow(int(factors[0]), -1, 1 << 64)))
        down[0] = 1
        value = (total[length:] - total[:n]) * np.cumprod(down, dtype=np.uint64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text[:n] == text[length - 1 :])
    return mix(value[at] + factors[1]), at


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about ``most`` bytes, at least one row each."""
    sizes = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, to - at)
        at = to
