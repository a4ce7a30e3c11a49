"""Documents packed into training windows of a fixed length, with hardly any padding.

Each task packs its own documents as they come.  A document longer than a
window fills whole windows first.  Its rest goes to the fill level that leaves
the smallest sum of squares of the numbers of open windows per level: that
keeps all levels in stock, so a fitting gap is usually at hand and few
documents are cut.  What is still open at the end, or once more than ``MOST_OPEN``
windows are open (which bounds a task's memory), is evened out by moving
pieces from the emptiest windows into the gaps of the fullest, and the very
last tokens are dealt into windows whose length is a power of two.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.memory import give_back
from quarry.llm.shipping import ship_package
from quarry.llm.tokens import word_encoder

MOST_OPEN = 2048
# A piece: document id, tokens before it, its ids, tokens of the document.
Piece = tuple[int | None, int, np.ndarray, int]


class Packer:
    """Open windows by fill level; ``add`` and ``finish`` yield windows as lists of pieces."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)
        self.counts = np.zeros(length + 1, np.int64)  # open windows at each level
        self.n_open = 0

    def _level(self, size: int) -> int:
        """The level to put ``size`` tokens on: 0 opens a window; ties take the fullest."""
        levels = np.arange(self.length - size, -1, -1)
        gained = np.where(levels + size < self.length, 2 * self.counts[levels + size] + 1, 0)
        change = gained + np.where(levels > 0, 1 - 2 * self.counts[levels], 0)
        usable = (self.counts[levels] > 0) | (levels == 0)
        return int(levels[np.argmin(np.where(usable, change, np.iinfo(np.int64).max))])

    def _put(self, level: int, window: list[Piece]) -> None:
        self.open[level].append(window)
        self.counts[level] += 1
        self.n_open += 1

    def add(self, name: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        whole = len(ids) - len(ids) % self.length
        for at in range(0, whole, self.length):
            yield [(name, at, ids[at : at + self.length], len(ids))]
        size = len(ids) - whole
        if not size:
            return
        level = self._level(size)
        window: list[Piece] = []
        if level:
            window = self.open[level].pop()
            self.counts[level] -= 1
            self.n_open -= 1
        window.append((name, whole, ids[whole:].copy(), len(ids)))
        if level + size == self.length:
            yield window
        else:
            self._put(level + size, window)
        if self.n_open > MOST_OPEN:
            yield from self._even_out()

    def _even_out(self) -> Iterator[list[Piece]]:
        """Fill the fullest open windows from the emptiest; at most one stays open."""
        windows = [w for level in sorted(self.open, reverse=True) for w in self.open[level]]
        self.open.clear()
        self.counts[:] = 0
        self.n_open = 0
        while windows:
            window, windows = windows[0], windows[1:]
            gap = self.length - sum(len(p[2]) for p in window)
            while gap and windows:
                name, start, ids, total = windows[-1].pop()
                window.append((name, start, ids[:gap], total))
                if len(ids) > gap:
                    windows[-1].append((name, start + gap, ids[gap:], total))
                gap -= len(window[-1][2])
                if not windows[-1]:
                    windows.pop()
            if gap:
                self._put(self.length - gap, window)
                return
            yield window

    def finish(self) -> Iterator[list[Piece]]:
        yield from self._even_out()
        for last in [w for some in self.open.values() for w in some]:
            left = sum(len(p[2]) for p in last)
            while left:
                size = 1 << (left.bit_length() - 1)
                window, gap = [], size
                while gap:
                    name, start, ids, total = last.pop()
                    window.append((name, start, ids[:gap], total))
                    if len(ids) > gap:
                        last.append((name, start + gap, ids[gap:], total))
                    gap -= len(window[-1][2])
                left -= size
                yield window


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and pack every document's tokens; one row per piece.

    Returns doc_id, start (the document's tokens before the piece), length,
    ids_crc32, doc_tokens, sequence_id, offset (in the sequence, without gaps
    from 0) and, if asked for, the piece's ids.  A null text is empty and
    still has its end token.  Repeated ids are packed as separate documents;
    other columns are ignored.  No shuffle: each task fills its own windows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer, end_id), Packer(length)

        def windows() -> Iterator[list[Piece]]:
            for batch in batches:
                for name, ids in encoder.encode_batch(batch):
                    yield from packer.add(name, ids)
            yield from packer.finish()

        out, number = [], TaskContext.get().partitionId() << 36
        for window in windows():
            offset = 0
            for name, start, ids, total in window:
                out.append((name, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, number, offset) + (ids.astype(np.int32),) * with_ids)
                offset += len(ids)
            number += 1
            if len(out) >= 2000:
                yield _batch(out, schema)
                out = []
        if out:
            yield _batch(out, schema)
            out = []
        give_back()

    return rows.mapInArrow(pack, "doc_id LONG, start LONG, length LONG, ids_crc32 LONG, doc_tokens LONG, sequence_id LONG, offset LONG" + ", ids ARRAY<INT>" * with_ids)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
