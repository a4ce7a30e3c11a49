"""Window operators: ranks, top-k per group, whole-table positions.

Partitioned windows shuffle by their partition key.  A window over the whole
table would put every row in one task, so :func:`global_row_number` numbers
rows from a range-partitioned sort instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int, name: str = "rank", ties: bool = True
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``.

    ``ties=True`` ranks with ``dense_rank`` (every row tied at a kept value
    stays); ``ties=False`` with ``row_number``.  For small ``k`` Spark plans a
    window group limit on both sides of the shuffle, so each task forwards
    only its local top rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rank = F.dense_rank() if ties else F.row_number()
    return df.withColumn(name, rank.over(w)).where(F.col(name) <= k)


def gap_to_max(df: DataFrame, keys: Sequence[str], value: str, name: str = "gap") -> DataFrame:
    """Adds the group's maximum of ``value`` minus the row's value.

    The maxima are aggregated and joined back, so no task gets a whole group.
    """
    top = df.groupBy(*[F.col(k).alias(f"_gap_{k}") for k in keys]).agg(F.max(value).alias("_gap_top"))
    same = [F.col(k).eqNullSafe(F.col(f"_gap_{k}")) for k in keys]
    return df.join(top, same).select(*df.columns, (F.col("_gap_top") - F.col(value)).alias(name))


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "num") -> DataFrame:
    """1-based position of every row in the whole table, by ``order_by``.

    ``order_by`` must be a total order (end it with a unique column), so the
    numbering is repeatable.  Plan: a range-partitioned global sort; the
    position inside each sorted partition comes from
    ``monotonically_increasing_id`` (partition index in the upper bits); the
    rows per partition (one row per partition) give each partition's offset,
    which joins back as a broadcast of at most one row per partition.  The
    sorted rows are checkpointed first so both uses see the same partitions.
    No step puts all rows into one task.
    """
    ordered = df.orderBy(*order_by).withColumn("_grn_id", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(ordered)
    part = F.shiftright(F.col("_grn_id"), 33)
    local = F.col("_grn_id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ordered.groupBy(part.alias("_grn_part")).agg(F.count(F.lit(1)).alias("_grn_n"))
    w = Window.orderBy("_grn_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_grn_part", F.coalesce(F.sum("_grn_n").over(w), F.lit(0)).alias("_grn_off"))
    out = ordered.join(F.broadcast(offsets), part == F.col("_grn_part"), "inner")
    return out.withColumn(name, F.col("_grn_off") + local + 1).drop("_grn_id", "_grn_part", "_grn_off")


def lag_lead(
    df: DataFrame,
    value: str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    lag_default: object = None,
    lag_name: str = "prev",
    lead_name: str = "next",
) -> DataFrame:
    """Adds the previous row's ``value`` (``lag_default`` on the first row)
    and the next row's (NULL on the last).

    Without ``partition_by`` the window covers the whole input in one task;
    use it only on aggregated, bounded inputs such as one row per day.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    return df.withColumn(lag_name, F.lag(value, 1, lag_default).over(w)).withColumn(
        lead_name, F.lead(value, 1).over(w)
    )


def group_row_number(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], name: str = "seq") -> DataFrame:
    """1-based position of each row within its group of ``keys``, by ``order_by``.

    Equal to ``row_number()`` over ``Window.partitionBy(keys).orderBy(order_by)``
    (rows tied on every ordering column take consecutive numbers in some
    order), but safe for a group that holds a large share of all rows: the
    rows are range-partitioned on (keys, order_by), so a hot group is spread
    over many tasks instead of one.  Each task's rows of a group get their
    local positions; the rows of the same group in earlier partitions give
    the offset, from an aggregate with one row per (partition, group).  The
    sorted rows are checkpointed so every use sees the same partitions.
    """
    ordered = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys], *order_by).withColumn(
        "_grn_id", F.monotonically_increasing_id()
    )
    ordered = reliable_checkpoint(ordered)
    part = F.shiftright(F.col("_grn_id"), 33)
    local = F.col("_grn_id").bitwiseAND(F.lit((1 << 33) - 1))
    stats = ordered.groupBy(part.alias("_grn_part"), *keys).agg(
        F.count(F.lit(1)).alias("_grn_n"), F.min(local).alias("_grn_first")
    )
    earlier = Window.partitionBy(*keys).orderBy("_grn_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        F.col("_grn_part"), *[F.col(k).alias(f"_grn_k{i}") for i, k in enumerate(keys)], "_grn_first",
        F.coalesce(F.sum("_grn_n").over(earlier), F.lit(0)).alias("_grn_off"),
    )
    cond = part == F.col("_grn_part")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_grn_k{i}"))
    out = ordered.join(offsets, cond, "inner")
    seq = F.col("_grn_off") + (local - F.col("_grn_first")) + 1
    return out.withColumn(name, seq).drop(
        "_grn_id", "_grn_part", "_grn_first", "_grn_off", *[f"_grn_k{i}" for i in range(len(keys))]
    )


def running_totals(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], sums: Mapping[str, Column]) -> DataFrame:
    """Adds ``name`` and ``name_total`` for each ``name: value`` of ``sums``.

    ``name`` is the sum of ``value`` over the earlier rows of the row's group,
    0 for the first; ``name_total`` is the whole group's sum.  NULL keys form
    a group, NULL values count as 0.  Without ``keys`` the table is one group.
    ``order_by`` should be a total order.

    The rows are range-partitioned on (keys, order_by) and checkpointed, so a
    group that holds most rows spreads over many tasks.  Each task sums its
    own rows; one row per (partition, group) carries the sums before it.
    """
    names = list(sums)
    ordered = df.withColumns({f"_rt_{n}": F.coalesce(c, F.lit(0)) for n, c in sums.items()})
    ordered = ordered.orderBy(*[F.col(k).asc_nulls_first() for k in keys], *order_by).withColumn("_rt_id", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(ordered).withColumn("_rt_part", F.shiftright("_rt_id", 33))
    stats = ordered.groupBy("_rt_part", *keys).agg(*[F.sum(f"_rt_{n}").alias(f"_rt_own_{n}") for n in names])
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        F.col("_rt_part").alias("_rt_of"), *[F.col(k).alias(f"_rt_k{i}") for i, k in enumerate(keys)],
        *[F.coalesce(F.sum(f"_rt_own_{n}").over(earlier), F.lit(0)).alias(f"_rt_off_{n}") for n in names],
        *[F.sum(f"_rt_own_{n}").over(group).alias(f"{n}_total") for n in names],
    )
    same = F.col("_rt_part") == F.col("_rt_of")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_rt_k{i}"))
    here = Window.partitionBy("_rt_part", *keys).orderBy("_rt_id").rowsBetween(Window.unboundedPreceding, -1)
    own = ordered.withColumns({n: F.coalesce(F.sum(f"_rt_{n}").over(here), F.lit(0)) for n in names})
    joined = own.join(offsets, same).withColumns({n: F.col(n) + F.col(f"_rt_off_{n}") for n in names})
    return joined.select(*df.columns, *names, *[f"{n}_total" for n in names])
