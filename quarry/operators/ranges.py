"""Join points to the intervals that contain them, without comparing all with all.

:func:`range_join` looks at the ranges first.  Few ranges are broadcast, cut
into bins, so that points find them by equal bins where they lie.  Ranges too
large for that are met by a sweep (:func:`sweep_join`): points are dealt into
cells by value, and a range is copied only to the cells that it crosses.
:func:`coverage_gaps` finds what no range covers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.joins import BROADCAST_MAX_BYTES, row_bytes

# Places of the first and last value of a range, from its bounds.
_CLOSED = {"neither": (1, 1), "both": (0, 0), "left": (0, 1), "right": (1, 0)}
CELL_ROWS = 500_000


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    value: str,
    lo: str,
    hi: str,
    closed: str = "neither",
    bin_bits: int | None = None,
    fanout_bits: int = 4,
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Inner join of every point with every range that contains it.

    ``closed`` says which bounds belong to a range: ``neither`` (the default,
    ``lo < value < hi``), ``both``, ``left`` or ``right``.  A range with a NULL
    bound, or with no value between its bounds, contains nothing; a point
    inside two overlapping ranges gives two rows; a NULL point is in no range.
    The columns are integers, and the two sides' names differ.

    One small aggregate over the ranges counts them by width.  Narrow ranges
    are cut into bins of ``2**bin_bits`` (by default their typical width), wide
    ones into bins ``2**fanout_bits`` times larger, and so on, so that a range
    has at most ``2**fanout_bits + 1`` bins.  If all ranges, repeated for their
    bins, fit into ``broadcast_max_bytes``, they are broadcast and the points
    stay where they lie; a point has one bin for each size of bin in use.
    Otherwise both sides are swept, see :func:`sweep_join`.
    """
    if closed not in _CLOSED:
        raise ValueError(f"closed must be one of {sorted(_CLOSED)}")
    lo_pad, hi_pad = _CLOSED[closed]
    bounds = {"_rj_first": F.col(lo).cast("bigint") + lo_pad, "_rj_last": F.col(hi).cast("bigint") - hi_pad}
    valid = ranges.withColumns(bounds).where("_rj_first <= _rj_last")
    # 2**(width - 1) <= values in the range < 2**width
    width = F.length(F.bin(F.col("_rj_last") - F.col("_rj_first") + 1))
    found = valid.groupBy(width.alias("width")).agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes(ranges)).alias("size")).collect()
    if bin_bits is None:
        bin_bits = max(sum(r.width * r.n for r in found) // max(sum(r.n for r in found), 1) - 1, 0)

    def bits_of(width: int) -> int:
        return bin_bits + fanout_bits * max(0, math.ceil((width - fanout_bits - bin_bits) / fanout_bits))

    sizes = sorted({bits_of(r.width) for r in found})
    if sum(r.size * (2 ** max(r.width - bits_of(r.width), 0) + 1) for r in found) > broadcast_max_bytes:
        return sweep_join(points, valid, value, "_rj_first", "_rj_last", cell_rows).drop("_rj_first", "_rj_last")

    def bin_of(c: Column, bits: int) -> Column:
        return F.shiftright(c, bits)

    bits, bins = F.lit(0), F.lit(None).cast("array<bigint>")
    for size in sizes:
        own = width.isin([r.width for r in found if bits_of(r.width) == size])
        bits = F.when(own, F.lit(size)).otherwise(bits)
        bins = F.when(own, F.sequence(bin_of(F.col("_rj_first"), size), bin_of(F.col("_rj_last"), size))).otherwise(bins)
    cut = valid.select("*", bits.alias("_rj_bits"), F.explode(bins).alias("_rj_bin"))
    v = F.col(value).cast("bigint")
    own = F.array(*[F.struct(F.lit(size).alias("_rj_own"), bin_of(v, size).alias("_rj_at"), v.alias("_rj_value")) for size in sizes or [0]])
    # Compared as generated, the value isn't worked out a second time to leave out NULL.
    inside = (F.col("_rj_value") >= F.col("_rj_first")) & (F.col("_rj_value") <= F.col("_rj_last"))
    same = (F.col("_rj_own") == F.col("_rj_bits")) & (F.col("_rj_at") == F.col("_rj_bin"))
    joined = points.select("*", F.inline(own)).join(F.broadcast(cut), same & inside)
    return joined.drop("_rj_own", "_rj_at", "_rj_value", "_rj_bits", "_rj_bin", "_rj_first", "_rj_last")


def sweep_join(points: DataFrame, ranges: DataFrame, value: str, first: str, last: str, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Inner join of points with the ranges from ``first`` to ``last``, both included, that hold their ``value``.

    Quantiles of the points' values part them into cells of about
    ``cell_rows`` rows.  A value that fills several cells is dealt over them.
    Each point is in one cell; a range goes to each cell that it crosses, and
    no others.  A cell's points are sorted, so a range finds its own by two
    binary searches.
    """
    present = points.where(F.col(value).isNotNull())
    n = math.ceil(present.count() / cell_rows)
    shares = F.array(*[F.lit(k / n) for k in range(1, n)])
    splits = present.agg(F.percentile_approx(F.col(value).cast("bigint"), shares, F.lit(max(10_000, 10 * n)))).first()[0] if n > 1 else []
    splits = np.array(splits, np.int64)

    # These functions travel with the plan, so they use nothing of this module.
    def with_columns(batch: pa.RecordBatch, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c.astype(np.int32)) for c in columns.values()]], [*batch.schema.names, *columns])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = 0
        for batch in batches:
            v = batch.column(value).to_numpy().astype(np.int64)
            low, high = np.searchsorted(splits, v, "left"), np.searchsorted(splits, v, "right")
            yield with_columns(batch, {"_rj_cell": low + (dealt + np.arange(len(v))) % (high - low + 1)})
            dealt += len(v)

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, end = (batch.column(c).to_numpy().astype(np.int64) for c in (first, last))
            yield with_columns(batch, {"_rj_from": np.searchsorted(splits, start, "left"), "_rj_to": np.searchsorted(splits, end, "right")})

    def sweep(own: pa.Table, crossing: pa.Table) -> pa.Table:
        v = own.column(value).to_numpy().astype(np.int64)
        order = np.argsort(v)
        start = np.searchsorted(v[order], crossing.column(first).to_numpy(), "left")
        n_inside = np.searchsorted(v[order], crossing.column(last).to_numpy(), "right") - start
        each = np.repeat(np.arange(len(n_inside)), n_inside)
        point = order[np.arange(len(each)) + np.repeat(start - np.cumsum(n_inside) + n_inside, n_inside)]
        left, right = own.drop_columns("_rj_cell").take(pa.array(point)), crossing.drop_columns("_rj_cell").take(pa.array(each))
        return pa.Table.from_arrays([*left.columns, *right.columns], [*left.column_names, *right.column_names])

    added = lambda df, *names: T.StructType([*df.schema.fields, *[T.StructField(c, T.IntegerType()) for c in names]])
    dealt = present.mapInArrow(deal, added(present, "_rj_cell"))
    crossed = ranges.mapInArrow(cross, added(ranges, "_rj_from", "_rj_to"))
    copies = crossed.withColumn("_rj_cell", F.explode(F.sequence("_rj_from", "_rj_to"))).drop("_rj_from", "_rj_to")
    schema = T.StructType([*points.schema.fields, *ranges.schema.fields])
    return dealt.groupBy("_rj_cell").cogroup(copies.groupBy("_rj_cell")).applyInArrow(sweep, schema)


def coverage_gaps(ranges: DataFrame, first: str, last: str, low: int, high: int, cells: int = 256) -> DataFrame:
    """(first, last) of every longest run of whole numbers from ``low`` to ``high`` that no range covers.

    Ranges include both ends; one without an end, or with its ends swapped,
    covers nothing.  The numbers are parted into ``cells``, ranges are cut at
    the cells' ends, and each cell finds its own gaps in one pass over its
    ranges.  Only gaps that touch a cell's end, two per cell at most, are then
    joined with their neighbours.
    """
    width = -(-(high - low + 1) // cells)
    clipped = ranges.select(F.greatest(F.col(first).cast("bigint"), F.lit(low)).alias("lo"), F.least(F.col(last).cast("bigint"), F.lit(high)).alias("hi"), first, last)
    valid = clipped.where(F.col(first).isNotNull() & F.col(last).isNotNull() & (F.col("lo") <= F.col("hi")))
    cell_of = lambda c: F.floor((F.col(c) - low) / width)
    start = F.col("cell") * width + low
    end = F.least(start + width - 1, F.lit(high))
    cut = valid.select("lo", "hi", F.explode(F.sequence(cell_of("lo"), cell_of("hi"))).alias("cell"))
    pieces = cut.select("cell", F.greatest("lo", start).alias("lo"), F.least("hi", end).alias("hi"))
    # A piece behind each cell's last number closes its last gap.
    closing = ranges.sparkSession.range(cells).select(F.col("id").alias("cell")).where(start <= high).select("cell", (end + 1).alias("lo"), (end + 1).alias("hi"))
    marks = pieces.union(closing).groupBy("cell", "lo").agg(F.max("hi").alias("hi"))
    before = F.max("hi").over(Window.partitionBy("cell").orderBy("lo").rowsBetween(Window.unboundedPreceding, -1))
    gaps = marks.select("cell", (F.coalesce(before, start - 1) + 1).alias("first"), (F.col("lo") - 1).alias("last")).where("first <= last")
    at_end = (F.col("first") == start) | (F.col("last") == end)
    order = Window.orderBy("first")
    fresh = F.coalesce(F.col("first") != F.lag("last").over(order) + 1, F.lit(True)).cast("int")
    chained = gaps.where(at_end).select("first", "last", fresh.alias("fresh")).withColumn("run", F.sum("fresh").over(order))
    joined = chained.groupBy("run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")
    return gaps.where(~at_end).select("first", "last").union(joined)
