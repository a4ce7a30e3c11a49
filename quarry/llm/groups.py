"""Sorted Arrow batches cut so that rows with equal keys stay together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 1024


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups with the first row of each group and the end, from batches in order of ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if held and keys[-1] == held[0].column(key)[0].as_py():
            held.append(batch)
            continue
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        yield from _bounds([*held, batch.slice(0, cut)], key)
        held = [batch.slice(cut)]
    yield from _bounds(held, key)


def _bounds(batches: list[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    if batches and (table := pa.Table.from_batches(batches).combine_chunks()).num_rows:
        keys = table.column(key).to_numpy()
        yield table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def tiled(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Keep the rows whose ``key`` others share, and split large groups for comparison in pairs.

    A group of more than :data:`TILE` rows is dealt into tiles by ``name``, and
    every two tiles meet under a key of their own, so that any two rows meet
    and no task gets the whole group.  Adds ``tile`` (the row's own) and
    ``within`` (whether pairs of one tile are to be compared under this key).
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("size")).filter("size > 1").withColumnRenamed(key, "shared")
    tiles = F.ceil(F.col("size") / F.lit(TILE)).cast("int")
    placed = rows.join(sizes, F.col(key) == F.col("shared")).withColumn("tiles", tiles).withColumn("tile", F.pmod(F.hash(name), F.col("tiles")))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).filter("tiles = 1 OR other != tile")
    pair = F.when(F.col("tiles") == 1, F.col(key)).otherwise(F.xxhash64(key, F.least("tile", "other"), F.greatest("tile", "other")))
    # A tile's own pairs are compared where it meets the next one.
    within = (F.col("tiles") == 1) | (F.pmod(F.col("tile") + 1, F.col("tiles")) == F.col("other"))
    return met.withColumn(key, pair).withColumn("within", within).drop("shared", "size", "tiles", "other")
