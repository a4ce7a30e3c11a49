"""Near-duplicate documents: MinHash bands, Bayesian pruning and exact checks.

A document is the set of its runs of five words.  Documents with equal sets
are represented by one of them.  Representatives that agree in all six values
of any of twenty bands of MinHash signatures are compared batch by batch: a
pair is dropped as soon as its agreement so far leaves the wanted similarity
less likely than a chosen miss probability.  What survives is compared by its
full sets: first the likeliest links that join all others, then every pair
that is still in different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.groups import tiled, whole_groups
from quarry.llm.shipping import ship_package
from quarry.llm.words import mix, run_hashes, slices, word_hashes
from quarry.session import reliable_checkpoint

SHINGLE = 5
BANDS, VALUES = 20, 6
BATCH = 24
# Rows compared at once with all of their bucket; bounds a worker's memory.
ROWS = 64
_RANDOM = np.random.default_rng(7)
_FLIP = _RANDOM.integers(0, 1 << 32, BANDS * VALUES, dtype=np.uint32)
_FACTOR = _RANDOM.integers(0, 1 << 31, BANDS * VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
FEATURES = "id LONG, n_shingles LONG, print1 LONG, print2 LONG, signature BINARY, bands ARRAY<LONG>"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and each text's first one.

    A text with fewer words than a shingle has one, of all its words; a text
    without words has none.
    """
    hashes, first = word_hashes(texts, lower=True)
    found, at = run_hashes(hashes, first, SHINGLE)
    owner = np.searchsorted(first, at, "right") - 1
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE - 1):
        inside = first[short] + k < first[short + 1]
        whole[inside] = mix(whole[inside] + hashes[(first[short] + k)[inside]])
    found, owner = np.concatenate([found, whole]), np.concatenate([owner, short])
    order = np.lexsort([found, owner])
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(first)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of one set."""
    x, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(BANDS * VALUES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(x), 2048):
        np.minimum(least, ((x[k : k + 2048, None] ^ _FLIP) * _FACTOR).min(axis=0), out=least)
    return least


def _running_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values modulo 2**64; every bit counts, so equal sets have equal differences."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        for part in slices(batch, "text"):
            sets, first = shingle_sets(part.column("text"))
            upto = _running_sums(mix(sets)), _running_sums(mix(sets ^ np.uint64(0x5555)))
            prints = [pa.array((u[first[1:]] - u[first[:-1]]).view(np.int64)) for u in upto]
            values = np.stack([signature(sets[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)])
            key = np.zeros((len(values), BANDS), np.uint64) + salt
            for k in range(VALUES):
                key = mix(key + values.reshape(-1, BANDS, VALUES)[:, :, k])
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * BANDS, pa.int32()), pa.array(key.ravel().view(np.int64)))
            short = pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(first)), *prints, short, bands], names=["id", "n_shingles", "print1", "print2", "signature", "bands"])


@lru_cache(maxsize=4)
def fewest_matches(similarity: float, miss: float) -> np.ndarray:
    """After each batch: the fewest equal values with which the similarity is still likelier than ``miss``.

    The similarity's posterior, from a uniform prior, is worked out on a grid.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    fewest = []
    for n in range(BATCH, BANDS * VALUES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log(1 - grid)
        weight = np.exp(log - log.max(axis=1, keepdims=True))
        fewest.append(int(np.argmax((weight[:, grid >= similarity].sum(axis=1) / weight.sum(axis=1)) >= miss)))
    return np.array(fewest)


def _survivors(values: np.ndarray, left: np.ndarray, right: np.ndarray, fewest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that no batch has ruled out, and how many values agree."""
    matches = np.zeros(len(left), np.int32)
    for k, least in enumerate(fewest):
        part = values[:, k * BATCH : (k + 1) * BATCH]
        matches += (part[left] == part[right]).sum(axis=1, dtype=np.int32)
        keep = matches >= least
        left, right, matches = left[keep], right[keep], matches[keep]
    return left, right, matches


def _joining(left: np.ndarray, right: np.ndarray, matches: np.ndarray, n: int) -> np.ndarray:
    """Of pairs among ``n`` rows, those that join something new when the most alike come first."""
    parent, keep = list(range(n)), []
    for k in np.argsort(-matches, kind="stable").tolist():
        a, b = int(left[k]), int(right[k])
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        while parent[b] != b:
            parent[b] = b = parent[parent[b]]
        if a != b:
            parent[a] = b
            keep.append(k)
    return np.array(keep, np.int64)


def _pairs(similarity: float, miss: float, joining: bool):
    """Compares the rows of each bucket whose groups differ; ``joining`` keeps a spanning forest of the pairs."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fewest = fewest_matches(similarity, miss)
        for table, bounds in whole_groups(batches, "key"):
            ids, group, band, tile, within = (table.column(c).to_numpy() for c in ("rep", "group", "band", "tile", "within"))
            values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
            bands = pc.list_flatten(table.column("bands")).to_numpy().reshape(-1, BANDS)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                found = []
                for at in range(a, b, ROWS):
                    i, j = np.divmod(np.arange(min(ROWS, b - at) * (b - at)), b - at)
                    later = i < j
                    i, j = i[later] + at, j[later] + at
                    meet = (group[i] != group[j]) & ((tile[i] != tile[j]) | within[i])
                    i, j, matches = _survivors(values, i[meet], j[meet], fewest)
                    # A pair counts in the first band that it shares.  The signature's short values may agree in others.
                    first = (bands[i] == bands[j]).argmax(axis=1) == band[i]
                    found.append((i[first], j[first], matches[first]))
                i, j, matches = (np.concatenate(x) for x in zip(*found, strict=True))
                if joining and len(i):
                    keep = _joining(i - a, j - a, matches, b - a)
                    i, j = i[keep], j[keep]
                if len(i):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids[j])], names=["a", "b"])

    return compare


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                sets = [shingle_sets(part.column(c)) for c in ("text_a", "text_b")]
                sizes = [np.diff(first) for _, first in sets]
                row, value = np.concatenate([np.repeat(np.arange(part.num_rows), n) for n in sizes]), np.concatenate([s for s, _ in sets])
                order = np.lexsort([value, row])
                both = (value[order][1:] == value[order][:-1]) & (row[order][1:] == row[order][:-1])
                common = np.bincount(row[order][1:][both], minlength=part.num_rows)
                linked = pa.array(100 * common >= percent * (sizes[0] + sizes[1] - common))
                yield part.select(["a", "b"]).filter(linked)

    return confirm


def find_near_duplicates(docs: DataFrame, percent: int = 80, miss: float = 1e-3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    Returns the id, n_shingles, component_id (the smallest id that links lead
    to, its own included) and kept, one row per input row.  A text without
    words is linked with nothing.  Rows that repeat an id are copies of each
    other where their sets are equal.  A row without an id is kept.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    features = reliable_checkpoint(rows.mapInArrow(_features, FEATURES))
    prints = ["print1", "print2", "n_shingles"]
    sets = features.filter("n_shingles > 0").groupBy(*prints).agg(F.min("id").alias("rep"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    sets = reliable_checkpoint(sets)
    named = sets.select(F.col("rep").alias("name"), "signature", "bands")
    met = reliable_checkpoint(tiled(sets.select("rep", F.posexplode("bands").alias("band", "key")), "key", "rep"))
    near = met.select(F.col("rep").alias("near")).distinct()
    texts = reliable_checkpoint(rows.join(near, F.col("id") == F.col("near")).select("id", "text"))

    def links(grouped: DataFrame, joining: bool) -> DataFrame:
        """Confirmed links between rows of ``grouped`` that are in different groups."""
        signed = grouped.join(named, F.col("rep") == F.col("name")).drop("name")
        pairs = signed.repartition("key").sortWithinPartitions("key").mapInArrow(_pairs(percent / 100, miss, joining), "a LONG, b LONG").distinct()
        side = lambda x: texts.select(F.col("id").alias(f"id_{x}"), F.col("text").alias(f"text_{x}"))
        placed = pairs.join(side("a"), F.col("a") == F.col("id_a")).join(side("b"), F.col("b") == F.col("id_b"))
        return reliable_checkpoint(placed.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(percent), "a LONG, b LONG"))

    # The likeliest links first: most of what they join needs no further pairs.
    likely = links(met.withColumn("group", F.col("rep")), joining=True)
    so_far = connected_components(likely)
    rest = met.join(so_far, F.col("rep") == F.col("id"), "left").withColumn("group", F.coalesce("component", "rep")).drop("id", "component")
    joined = connected_components(likely.union(links(rest, joining=False)))
    members = features.select("id", *prints).join(sets.select(*[F.col(p).alias(f"of_{p}") for p in prints], "rep"), [F.col(p) == F.col(f"of_{p}") for p in prints], "left")
    grouped = members.join(joined.withColumnRenamed("id", "node"), F.col("rep") == F.col("node"), "left")
    component = F.coalesce("component", "rep", "id")
    return grouped.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
