"""Removal of passages that repeat anywhere in a corpus.

A window is a fixed number of consecutive words of one document.  Every word
covered by a window whose words also start at another place is removed.

Most windows occur once.  Count-min sketches find them cheaply: each block of
documents sketches its own windows, the sketches are merged range by range, and
a window counted once in any row of the merged sketch occurs once.  Counts
are only ever too high, so no repeated window is lost.  A second pass compares
just the windows that may repeat, by 96 bits of their hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.blocks import in_blocks, pack, pack_bits, pack_sorted, shard_ranges, unpack, unpack_bits, unpack_sorted
from quarry.llm.memory import give_back
from quarry.llm.words import run_hashes, text_bytes, word_bounds, word_hashes

ROWS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)  # odd factors, one for each row of the sketch
MESSAGE = "block LONG, shard LONG, keys BINARY, more BINARY"
_MESSAGE = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("keys", pa.binary()), ("more", pa.binary())])


def _windows(table: pa.Table, length: int) -> np.ndarray:
    """Hash of each window."""
    return run_hashes(*word_hashes(table.column("text")), length)[0]


def _messages(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [[]] * 4, _MESSAGE, strict=True)], schema=_MESSAGE)


def _columns(table: pa.Table) -> list[tuple]:
    return list(zip(*[table.column(c).to_pylist() for c in ("block", "shard", "keys", "more")], strict=True))


class _Passes:
    """What blocks and shards do with each other's messages."""

    def __init__(self, length: int, width_bits: int, shard_bits: int) -> None:
        self.length, self.width_bits, self.shard_bits = length, width_bits, shard_bits

    def _cells(self, windows: np.ndarray, row: int) -> np.ndarray:
        return (windows * ROWS[row]) >> np.uint64(64 - self.width_bits)

    def sketch(self, key: tuple, table: pa.Table) -> pa.Table:
        """A block's own sketch: its cells in each row, and which of them count two or more."""
        windows, out = _windows(table, self.length), []
        within = np.uint64((1 << (self.width_bits - self.shard_bits)) - 1)
        for row in range(len(ROWS)):
            cells, counts = np.unique(self._cells(windows, row), return_counts=True)
            for shard, part in shard_ranges(cells, self.width_bits, self.shard_bits):
                out.append((key[0].as_py(), shard * len(ROWS) + row, pack_sorted((cells[part] & within).astype(np.uint32)), pack_bits(counts[part] > 1)))
        return _messages(out)

    def merge(self, key: tuple, table: pa.Table) -> pa.Table:
        """One range of one row, merged: tells each block which of its cells count two or more."""
        once = np.zeros(1 << (self.width_bits - self.shard_bits), bool)
        twice, sent = once.copy(), _columns(table)
        for _, _, keys, more in sent:
            cells = unpack_sorted(keys, np.uint32)
            twice[cells] |= once[cells] | unpack_bits(more, len(cells))
            once[cells] = True
        return _messages([(block, shard, b"", pack_bits(twice[unpack_sorted(keys, np.uint32)])) for block, shard, keys, _ in sent])

    def suspects(self, key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        """A block's windows that count two or more in every row, by their full hashes."""
        hashes, first = word_hashes(table.column("text"))
        windows, _ = run_hashes(hashes, first, self.length)
        told, maybe = {shard: more for _, shard, _, more in _columns(answers)}, np.ones(len(windows), bool)
        for row in range(len(ROWS)):
            cells, place = np.unique(self._cells(windows, row), return_inverse=True)
            twice = np.zeros(len(cells), bool)
            for shard, part in shard_ranges(cells, self.width_bits, self.shard_bits):
                twice[part] = unpack_bits(told[shard * len(ROWS) + row], part.stop - part.start)
            maybe &= twice[place]
        check = run_hashes(hashes, first, self.length, seed=1)[0][maybe].astype(np.uint32)
        keys, at, counts = np.unique(windows[maybe], return_index=True, return_counts=True)
        check = check[at] & np.uint32(0x7FFFFFFF) | (counts > 1).astype(np.uint32) << np.uint32(31)
        return _messages([(key[0].as_py(), shard, pack_sorted(keys[part]), pack(check[part])) for shard, part in shard_ranges(keys, 64, self.shard_bits)])

    def compare(self, key: tuple, table: pa.Table) -> pa.Table:
        """Tells each block which of its suspects do repeat, in it or elsewhere."""
        sent = [(block, shard, unpack_sorted(keys, np.uint64), unpack(more, np.uint32)) for block, shard, keys, more in _columns(table)]
        keys, check = np.concatenate([s[2] for s in sent]), np.concatenate([s[3] for s in sent])
        again, check = check >> np.uint32(31) > 0, check & np.uint32(0x7FFFFFFF)
        order = np.lexsort([check, keys])
        same = (keys[order][1:] == keys[order][:-1]) & (check[order][1:] == check[order][:-1])
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        parts = np.split(again, np.cumsum([len(s[2]) for s in sent])[:-1])
        return _messages([(block, shard, pack_sorted(own[part]), b"") for (block, shard, own, _), part in zip(sent, parts, strict=True) if part.any()])

    def cut(self, key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        """The block's documents without the words of repeated windows."""
        hashes, first = word_hashes(table.column("text"))
        windows, at = run_hashes(hashes, first, self.length)
        repeated = np.concatenate([np.zeros(0, np.uint64), *(unpack_sorted(keys, np.uint64) for _, _, keys, _ in _columns(answers))])
        covered = np.zeros(len(hashes) + 1, np.int32)
        starts = at[np.isin(windows, repeated)]
        covered[starts] += 1
        covered[starts + self.length] -= 1
        gone = np.cumsum(covered[:-1]) > 0
        removed = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({"id": table.column("id"), "text": _without(table.column("text"), gone), "n_words": pa.array(np.diff(first)), "n_removed": pa.array(np.diff(removed[first])), "rest": table.column("rest")})


def _without(texts: pa.ChunkedArray, gone: np.ndarray) -> pa.Array:
    """Texts without the words marked as gone, each with the white space after it."""
    data, offsets = text_bytes(texts)
    starts, _, first = word_bounds(data, offsets)
    ends = np.minimum(np.append(starts[1:], len(data)), np.repeat(offsets[1:], np.diff(first)))
    change = np.zeros(len(data) + 1, np.int8)
    change[starts[gone]] += 1
    change[ends[gone]] -= 1
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    upto = offsets - np.concatenate([[0], np.cumsum(np.where(gone, ends - starts, 0))])[first]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(upto.astype(np.int64).tobytes()), pa.py_buffer(data[kept].tobytes())).cast(pa.string())


def _tidy(found: pa.Table) -> pa.Table:
    """Pass on what a block gave, once the memory that it took is returned."""
    give_back()
    return found


def remove_repeated_spans(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove repeated passages: (id, text, n_words, n_removed, columns of ``keep``), one row per input row.

    A removed word takes the white space after it along; all else stays as it
    was.  Windows are judged on the input, so copies lose all their words.
    Repeated rows are copies of each other.  A null text comes back empty.
    Other columns than those of ``keep`` are ignored.
    """
    rest = F.struct(F.lit(0).alias("_"), *[F.col(c).alias(f"kept_{c}") for c in keep]).alias("rest")
    blocks, n_blocks, n_bytes = in_blocks(docs, id_col, text_col, rest)
    shard_bits = math.ceil(math.log2(n_blocks))
    # More cells than bytes, so several for each window.
    passes = _Passes(length, max(16, math.ceil(math.log2(max(n_bytes, 1)))), shard_bits)
    told = blocks.groupBy("block").applyInArrow(lambda key, table: _tidy(passes.sketch(key, table)), MESSAGE).groupBy("shard").applyInArrow(lambda key, table: passes.merge(key, table), MESSAGE)
    sent = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(lambda key, table, answers: _tidy(passes.suspects(key, table, answers)), MESSAGE)
    found = sent.groupBy("shard").applyInArrow(lambda key, table: passes.compare(key, table), MESSAGE)
    types = T.StructType([*[T.StructField(c, T.StringType() if c == "text" else T.LongType()) for c in ("id", "text", "n_words", "n_removed")], blocks.schema["rest"]])
    cut = blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(lambda key, table, answers: _tidy(passes.cut(key, table, answers)), types)
    return cut.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "n_words", "n_removed", *[F.col(f"rest.kept_{c}").alias(c) for c in keep])
