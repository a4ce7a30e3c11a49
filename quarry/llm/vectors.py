"""Near-duplicate embeddings: Euclidean hashing in several tables and exact cosines.

Vectors are scaled to length 1, so that a high cosine is a short distance.
Each table projects them on random directions and rounds with a step: near
vectors fall into the same bucket of at least one table with a probability
that the numbers below fix, far ones rarely do, however many there are.  Vectors in a bucket are then
compared by their cosine in double precision.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.groups import tiled, whole_groups
from quarry.llm.shipping import ship_package
from quarry.llm.words import mix
from quarry.session import reliable_checkpoint

STEP = 2.0
# Chance that two vectors of the least cosine share no bucket, and unrelated vectors that one meets in a bucket.
MISS, STRANGERS = 1e-3, 0.5
BLOCK = 512
# Groups of so many vectors are looked through together first.
SMALL = 16
# So many links are looked up in the tables at once.
TOGETHER = 1 << 18


class Hashing(NamedTuple):
    """How many tables there are, and how many projections make up a bucket's key."""

    tables: int
    projections: int


def _same_step(cosine: float) -> float:
    """Chance that one rounded projection is equal for two unit vectors."""
    width = STEP / math.sqrt(2 - 2 * cosine)
    return 1 - 2 * NormalDist().cdf(-width) - 2 / (math.sqrt(2 * math.pi) * width) * (1 - math.exp(-width * width / 2))


def choose_hashing(n_vectors: int, min_cosine: float) -> Hashing:
    """Enough projections to keep unrelated vectors apart however many there are, and enough tables to find links.

    Projections grow with the logarithm of the number of vectors, tables with a small power of it.
    """
    near = _same_step(min(min_cosine, 0.9999))
    projections = max(1, math.ceil(math.log(max(n_vectors, 2) / STRANGERS) / -math.log(_same_step(0.0))))
    return Hashing(math.ceil(math.log(MISS) / math.log1p(-(near**projections))), projections)


@lru_cache(maxsize=4)
def _directions(length: int, hashing: Hashing) -> tuple[np.ndarray, np.ndarray]:
    """Every table's directions and shifts for vectors of one length, the same in all tasks."""
    random = np.random.default_rng([11, length])
    directions = random.normal(size=(length, *hashing)).transpose(1, 0, 2)
    return np.ascontiguousarray(directions), random.uniform(0, STEP, hashing)


def _rounded(vectors: np.ndarray, hashing: Hashing, tables: slice = slice(None)) -> np.ndarray:
    """Rounded projections in all or some tables: (vectors, tables, projections)."""
    directions, shifts = (x[tables] for x in _directions(vectors.shape[1], hashing))
    return np.stack([np.floor((vectors @ d + s) / STEP).astype(np.int8) for d, s in zip(directions, shifts, strict=True)], axis=1)


def _buckets(vectors: np.ndarray, hashing: Hashing, tables: slice = slice(None)) -> np.ndarray:
    """Keys of the vectors' buckets in all or some tables: (vectors, tables)."""
    codes = _rounded(vectors, hashing, tables)
    salt = np.arange(hashing.tables, dtype=np.uint64)[tables] * np.uint64(0x9E3779B97F4A7C15)
    key = np.zeros(codes.shape[:2], np.uint64) + salt + np.uint64(vectors.shape[1])
    for k in range(hashing.projections):
        key = mix(key + codes[:, :, k].astype(np.int64).view(np.uint64))
    return key


def _hashed(hashing: Hashing):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes[sizes > 0]).tolist():
                rows = np.flatnonzero(sizes == size)
                vectors = values[starts[rows, None] + np.arange(size)]
                with np.errstate(all="ignore"):
                    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                sound = np.isfinite(vectors).all(axis=1)
                rows, vectors = rows[sound], vectors[sound]
                key = _buckets(vectors, hashing)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * hashing.tables, pa.int32()), pa.array(key.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("rep").take(pa.array(rows)), batch.column("copies").take(pa.array(rows)), pa.array([v.tobytes() for v in vectors], pa.binary()), lists], names=["rep", "copies", "unit", "buckets"])

    return hashed


def _worth_comparing(units: list[bytes], bounds: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which groups of vectors are large or hold a pair that may be linked; most small groups hold strangers only."""
    sizes = np.diff(bounds)
    worth, group = sizes > SMALL, np.repeat(np.arange(len(sizes)), sizes)
    lengths = np.array([len(u) for u in units])
    for length in np.unique(lengths[~worth[group]]).tolist():
        rows = np.flatnonzero((lengths == length) & ~worth[group])
        vectors, of = np.frombuffer(b"".join([units[k] for k in rows])).reshape(len(rows), -1), group[rows]
        for apart in range(1, int(sizes[of].max())):
            i = np.flatnonzero(of[apart:] == of[:-apart])
            # Sums may differ in their last digits from those of the comparison itself.
            worth[of[i[np.einsum("ij,ij->i", vectors[i], vectors[i + apart]) > min_cosine - 1e-9]]] = True
    return worth


def _first_met(vectors: np.ndarray, i: np.ndarray, j: np.ndarray, place: np.ndarray, hashing: Hashing) -> np.ndarray:
    """Which pairs share no bucket in the tables before ``place``; most pairs meet early and are looked up no further."""
    first, left, key = np.ones(len(i), bool), np.arange(len(i)), np.zeros(len(vectors), np.uint64)
    for table in range(int(place.max())):
        left = left[place[left] > table]
        if not len(left):
            break
        used = np.zeros(len(vectors), bool)
        used[i[left]] = used[j[left]] = True
        key[used] = _buckets(vectors[used], hashing, slice(table, table + 1))[:, 0]
        met = key[i[left]] == key[j[left]]
        first[left[met]] = False
        left = left[~met]
    return first


def _linked(table: pa.Table, links: list[tuple[np.ndarray, np.ndarray]], hashing: Hashing) -> pa.RecordBatch:
    """Each linked row's id, the first id that links lead to, and its links that no earlier table has found."""
    i, j = (np.concatenate(x) for x in zip(*links, strict=True))
    used = np.zeros(len(table), bool)
    used[i] = used[j] = True
    number, rows = np.cumsum(used) - 1, table.filter(pa.array(used))
    i, j = number[i], number[j]
    ids, copies, place = (rows.column(c).to_numpy() for c in ("rep", "copies", "band"))
    vectors = np.frombuffer(b"".join(rows.column("unit").to_pylist())).reshape(len(rows), -1)
    label, n_links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    # A pair counts in the first table that brings it together.
    first = _first_met(vectors, i, j, place[i], hashing)
    np.add.at(n_links, i[first], copies[j[first]])
    np.add.at(n_links, j[first], copies[i[first]])
    while True:  # every linked vector takes the smallest label it can reach
        before = label.copy()
        np.minimum.at(label, i, label[j])
        np.minimum.at(label, j, label[i])
        label = label[label]
        if np.array_equal(label, before):
            break
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[label]), pa.array(n_links)], names=["a", "b", "n"])


def _links(table: pa.Table, bounds: np.ndarray, min_cosine: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pairs of linked rows within the groups, some at a time, and the size of their vectors."""
    tile, within = (table.column(c).to_numpy() for c in ("tile", "within"))
    units = table.column("unit").to_pylist()
    worth = _worth_comparing(units, bounds, min_cosine)
    for a, b in zip(bounds[:-1][worth].tolist(), bounds[1:][worth].tolist(), strict=True):
        vectors = np.stack([np.frombuffer(u) for u in units[a:b]])
        for at in range(0, b - a, BLOCK):
            i, j = np.nonzero(vectors[at : at + BLOCK] @ vectors[at:].T >= min_cosine)
            i, j = i[i < j] + at + a, j[i < j] + at + a
            meet = (tile[i] != tile[j]) | within[i]
            if meet.any():
                yield len(units[a]), i[meet], j[meet]


def _compare(min_cosine: float, hashing: Hashing):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "key"):
            # Links of many groups are looked up together, each size of vector by itself.
            found, n_found = defaultdict(list), defaultdict(int)
            for size, i, j in _links(table, bounds, min_cosine):
                found[size].append((i, j))
                n_found[size] += len(i)
                if n_found[size] >= TOGETHER:
                    yield _linked(table, found.pop(size), hashing)
                    del n_found[size]
            for links in found.values():
                yield _linked(table, links, hashing)

    return compare


def find_near_vectors(vectors: DataFrame, min_cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors of at least ``min_cosine`` and group what links connect.

    Returns the id, n_links (other vectors linked directly), component_id
    (smallest id that links lead to, its own included) and kept, one row per
    input row.  Vectors that are null, empty, zero or hold null or non-finite
    components are linked with nothing, as are vectors of different lengths.
    Equal vectors are compared once and counted as often as they occur.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    same = F.xxhash64("vector"), F.hash("vector")
    rows = rows.withColumns({"print1": same[0], "print2": same[1]})
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x))
    distinct = rows.filter(whole).groupBy("print1", "print2").agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    hashed = reliable_checkpoint(distinct.select("rep", "copies", "vector", "print1", "print2"))
    hashing = choose_hashing(hashed.count(), min_cosine)
    units = reliable_checkpoint(hashed.select("rep", "copies", "vector").mapInArrow(_hashed(hashing), "rep LONG, copies LONG, unit BINARY, buckets ARRAY<LONG>"))
    met = tiled(units.select("rep", F.posexplode("buckets").alias("band", "key")), "key", "rep")
    met = met.join(units.select(F.col("rep").alias("name"), "copies", "unit"), F.col("rep") == F.col("name")).drop("name")
    found = reliable_checkpoint(met.repartition("key").sortWithinPartitions("key").mapInArrow(_compare(min_cosine, hashing), "a LONG, b LONG, n LONG"))
    counts = found.groupBy(F.col("a").alias("linked")).agg(F.sum("n").alias("n"))
    joined = connected_components(found.select("a", "b"))
    sound = units.select(F.col("rep").alias("sound"), "copies")
    groups = sound.join(counts, F.col("sound") == F.col("linked"), "left").join(joined, F.col("sound") == F.col("id"), "left")
    groups = groups.select("sound", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "sound").alias("component"))
    prints = hashed.select(F.col("print1").alias("of1"), F.col("print2").alias("of2"), "rep").join(groups, F.col("rep") == F.col("sound"))
    out = rows.select("id", "print1", "print2").join(prints, (F.col("print1") == F.col("of1")) & (F.col("print2") == F.col("of2")), "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
