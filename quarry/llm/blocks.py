"""Counting keys over a whole corpus without a row per key.

Documents are dealt into blocks of a few megabytes.  A block sends its sorted
distinct keys, packed, to the shards of the key range, each shard works out an
answer per key over all blocks, and the answers come back in the order of the
block's keys.  A frequent key costs one entry per block, so no shard grows with
it, and the shuffles carry a few bytes per key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shipping import ship_package

BLOCK_BYTES = 8 << 20


def in_blocks(docs: DataFrame, id_col: str, text_col: str, *more) -> tuple[DataFrame, int, int]:
    """Documents as (block, id, text, and columns of ``more``), the number of blocks and bytes of text.

    A null text is empty.  All uses of the result in one plan share its shuffle.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more)
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(n_bytes / BLOCK_BYTES))
    return rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n))).repartition(n, "block"), n, n_bytes


def pack(values: np.ndarray) -> bytes:
    """An array's bytes, those of equal weight side by side, compressed."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1) if len(values) else b""


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The array that :func:`pack` was given."""
    if not data:
        return np.zeros(0, kind)
    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def pack_bits(flags: np.ndarray) -> bytes:
    """A boolean array, packed; its length isn't kept."""
    return zstandard.compress(np.packbits(flags).tobytes(), 1)


def unpack_bits(data: bytes, n: int) -> np.ndarray:
    """The first ``n`` flags of :func:`pack_bits`."""
    return np.unpackbits(np.frombuffer(zstandard.decompress(data), np.uint8), count=n).astype(bool)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending unsigned keys as packed differences."""
    return pack(np.diff(keys, prepend=keys.dtype.type(0)))


def unpack_sorted(data: bytes, kind: type) -> np.ndarray:
    """The keys that :func:`pack_sorted` was given."""
    return np.cumsum(unpack(data, kind), dtype=kind)


def shard_ranges(keys: np.ndarray, key_bits: int, shard_bits: int) -> Iterator[tuple[int, slice]]:
    """Where each shard's keys lie in ascending ``keys`` of ``key_bits`` bits; shards without keys are left out."""
    shards = np.arange(1 << shard_bits, dtype=np.uint64) << np.uint64(key_bits - shard_bits)
    bounds = [*np.searchsorted(keys, shards.astype(keys.dtype)).tolist(), len(keys)]
    for shard in range(1 << shard_bits):
        if bounds[shard] < bounds[shard + 1]:
            yield shard, slice(bounds[shard], bounds[shard + 1])
