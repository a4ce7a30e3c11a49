"""Partition-level dataflow: per-partition functions, row ids, layout.

These are the few places where user code sees whole partitions.  Python
functions receive Arrow record batches (``mapInArrow``), never single rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_partitions(df: DataFrame, fn: Callable[[Iterator], Iterator], schema: str) -> DataFrame:
    """Apply ``fn`` to each partition as an iterator of Arrow record batches.

    ``fn`` yields record batches matching ``schema``; it may keep state
    across the batches of one partition.  It runs on the executors: define it
    inside the calling function (it is then shipped by value) or in a module
    installed on the executors.
    """
    return df.mapInArrow(fn, schema)


def with_row_id(df: DataFrame, name: str = "row_id", first: bool = True) -> DataFrame:
    """Add a unique, non-negative 64-bit id (increasing, not consecutive).

    No shuffle: the id is the partition index in the upper bits and the
    position within the partition in the lower bits.  Prepended by default.
    """
    rid = F.monotonically_increasing_id().alias(name)
    return df.select(rid, "*") if first else df.select("*", rid)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per physical partition: (partition_id, rows)."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


def rebalance(df: DataFrame, n: int | None = None, cols: Sequence[str] = ()) -> DataFrame:
    """Redistribute rows: by key (hash) when ``cols`` are given, else round robin.

    Without ``n`` the adaptive planner picks the partition count and splits
    skewed partitions (the ``rebalance`` hint).
    """
    if n is None:
        return df.hint("rebalance", *cols)
    return df.repartition(n, *cols) if cols else df.repartition(n)
