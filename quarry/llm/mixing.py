"""Mix sources to target weights in an order without clusters.

A source is a stream: its documents in a shuffled order, repeated if its
target is larger than it.  The mix is a schedule of slots, each for one block
of a stream.  Slots belong to van der Corput points, which fill the unit
interval evenly at every length: each source owns the points in its share of
the interval, so any stretch of the schedule holds the sources in proportion.
A source's slots, ranked, take its blocks one after another.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.windows import group_row_number, running_totals
from quarry.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
RUN = 1 << 16


def _share_out(sources: DataFrame, repeats: int) -> tuple[float, int]:
    """Words per unit of weight, once sources at their limit have left the rest to the others, and all words.

    Each pass lifts the level and finds the sources that it fills, by an
    aggregate over (source_size, weight); it ends when no source is added.
    """
    total, level, limited = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    full = F.col("source_size") * repeats
    while True:
        reached = full <= level * F.col("weight")
        taken, free = sources.agg(F.sum(F.when(reached, full).otherwise(0)), F.sum(F.when(reached, 0).otherwise(F.col("weight")))).first()
        if not free or taken <= limited:
            return level, total
        level, limited = (total - taken) / free, taken


def plan_sources(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), repeats: int = 3, block: int = 1024) -> tuple[DataFrame, int]:
    """What the mix takes of each source, and the bits of a slot's number.

    ``sizes`` has source and source_size.  Returns (source, source_size, target, goal, first,
    n_blocks): ``goal`` is the target in whole words, ``first`` the source's
    first point.  A source whose share is smaller than a slot has one slot.
    """
    order = [F.col("source").asc_nulls_last()]
    placed = running_totals(sizes, [], order, {"place": F.lit(1)})
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = reliable_checkpoint(placed.select("source", "source_size", weight.alias("weight")))
    level, total = _share_out(sources, repeats)
    bits = max(1, math.ceil(math.log2(max(total / block, 1))))
    full = F.col("source_size") * repeats
    reached = full <= level * F.col("weight")
    own = {"filled": F.when(reached, full).otherwise(0), "open": F.when(reached, 0).otherwise(F.col("weight"))}
    # Whole numbers are summed, so neighbours agree on their bound.
    summed = running_totals(sources, [], order, own)
    bound = lambda filled, opened: F.round(filled + level * opened).cast("long")
    start, end = bound(F.col("filled"), F.col("open")), bound(F.col("filled") + own["filled"], F.col("open") + own["open"])
    point = lambda word: F.least(F.ceil(word * float(1 << bits) / max(total, 1)), F.lit(1 << bits))
    goal = F.least(end - start, full)
    n_blocks = F.when(goal > 0, F.greatest(point(end) - point(start), F.lit(1))).otherwise(0)
    first = F.least(point(start), F.lit((1 << bits) - 1))
    target = F.when(reached, full.cast("double")).otherwise(level * F.col("weight"))
    return summed.select("source", "source_size", target.alias("target"), goal.alias("goal"), first.alias("first"), n_blocks.alias("n_blocks")), bits


def schedule_slots(sources: DataFrame, bits: int) -> DataFrame:
    """(source, slot, block): each source's points as places in the schedule, ranked from 0."""
    last = F.col("first") + F.col("n_blocks") - 1
    runs = sources.filter("n_blocks > 0").select("source", last.alias("last"), F.explode(F.sequence("first", last, F.lit(RUN))).alias("from"))
    points = runs.repartition("source", "from").select("source", F.explode(F.sequence("from", F.least(F.col("from") + RUN - 1, "last"))).alias("point"))
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    return group_row_number(points.select("source", slot.alias("slot")), ["source"], [F.col("slot")], "block").withColumn("block", F.col("block") - 1)


def _block_of(word: Column) -> Column:
    """The block that holds a word of a stream of ``goal`` words in ``n_blocks`` blocks, the first ones a word longer."""
    return F.call_function("if", word < F.col("longer") * (F.col("length") + 1), _div(word, F.col("length") + 1), F.col("longer") + _div(word - F.col("longer") * (F.col("length") + 1), F.greatest("length", F.lit(1))))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), repeats: int = 3, block: int = 1024, seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The schedule as pieces of documents; documents left out have one row without a slot.

    Returns row (a key for each input row), the id, source, size (words),
    source_size, target (words that the source is due), slot, start (the
    piece's first word in the document) and length.  Slots in ascending order,
    and a slot's pieces by ``place``, are the mix.

    Sources in the order of their names, NULL last, have the ``weights`` in
    turn and share as many words as there are.  No document is taken more than
    ``repeats`` times; what a source can't give goes to the others.  Blocks
    have about ``block`` words, the same number within a source.  A null text
    has no words.  Equal rows are documents of their own.  Other columns are
    ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = reliable_checkpoint(rows)
    sources, bits = plan_sources(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats, block)
    sources = reliable_checkpoint(sources)
    streams = running_totals(sized, ["source"], [F.xxhash64("id", F.lit(seed)), F.col("id"), F.col("size")], {"before": F.col("size")}).drop("before_total")
    of = sources.withColumnRenamed("source", "of").withColumns({"length": _div(F.col("goal"), F.greatest("n_blocks", F.lit(1))), "longer": F.col("goal") % F.greatest("n_blocks", F.lit(1))})
    known = streams.join(of, F.col("source").eqNullSafe(F.col("of")))
    # A document's words in the repeated stream, one span for each time round.
    span = lambda turn: F.struct((turn * F.col("source_size") + F.col("before")).alias("lo"), F.least(turn * F.col("source_size") + F.col("before") + F.col("size"), "goal").alias("hi"))
    spans = known.filter("size > 0 AND before < goal").withColumn("span", F.explode(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), span))).filter("span.lo < span.hi")
    cut = spans.withColumn("number", F.explode(F.sequence(_block_of(F.col("span.lo")), _block_of(F.col("span.hi") - 1))))
    begin = lambda number: number * F.col("length") + F.least(number, "longer")
    lo, hi = F.greatest("span.lo", begin(F.col("number"))), F.least("span.hi", begin(F.col("number") + 1))
    pieces = cut.select("row", "id", "source", "size", "source_size", "target", "number", (lo - F.col("span.lo")).alias("start"), (hi - lo).alias("length"), (lo - begin(F.col("number"))).alias("place"))
    slots = schedule_slots(sources, bits).withColumnRenamed("source", "of")
    taken = pieces.join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("number") == F.col("block"))).drop("of", "number", "block")
    left = known.filter("size = 0 OR before >= goal").select("row", "id", "source", "size", "source_size", "target", F.lit(0).cast("long").alias("length"))
    return taken.unionByName(left, allowMissingColumns=True).withColumnRenamed("id", id_col)
