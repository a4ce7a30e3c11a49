"""Keyed snapshots on plain Parquet: latest row per key, incremental merges.

Plain Parquet has no ``MERGE INTO`` and no multi-file transactions, so every
merge writes a complete new snapshot folder and never touches the previous
one; readers switch to the new folder when it is complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.aggregates import latest_row


def keyed_latest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One whole row per key: the one with the greatest ``order_col`` (NULL loses)."""
    order = [F.col(order_col).isNotNull(), F.col(order_col)]
    return latest_row(df, keys, order).select(*df.columns)


def write_keyed_table(df: DataFrame, path: str, key: str, order_col: str, partition_col: str) -> DataFrame:
    """Write the latest version of each (partition, key) as a partitioned table.

    Replaces earlier content of ``path``.  Rows are rebalanced by the
    partition column before the write, so each partition folder gets few
    files, and the adaptive planner splits a hot partition value over
    several writer tasks instead of one.
    Returns the table read back with the input's columns and types.
    """
    latest = keyed_latest(df, [partition_col, key], order_col)
    latest.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def incremental_merge(
    base: DataFrame, source: DataFrame, key: str, check_col: str, since: datetime | str
) -> DataFrame:
    """Merge source rows changed since ``since`` into the base snapshot.

    Source rows qualify when ``check_col >= since`` (NULL never does).  Per
    key the row with the greatest ``check_col`` wins; a source row beats a
    base row with the same value; identical repeats collapse.  Keys without
    a qualifying source row keep their base row.
    """
    changed = source.where(F.col(check_col) >= F.lit(since))
    tagged = base.withColumn("_from_source", F.lit(0)).unionByName(changed.withColumn("_from_source", F.lit(1)))
    merged = latest_row(tagged, [key], [F.col(check_col), F.col("_from_source")])
    return merged.select(*base.columns)


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int, placed: bool = False) -> DataFrame:
    """Write ``df`` as a new catalog table in ``buckets`` buckets by ``key``, one sorted file each; returns the table.

    ``placed`` says that each task already has whole buckets, as after a join
    with a table of as many buckets, so that the rows needn't be shuffled.
    """
    rows = df if placed else df.repartition(buckets, key)
    rows.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def merge_bucketed(base: DataFrame, source: DataFrame, key: str, check_col: str, since: datetime | str, buckets: int) -> DataFrame:
    """The result of :func:`incremental_merge` for a base read from a table of :func:`write_bucketed`.

    Only the changed source rows are shuffled, to the base's ``buckets``; the base
    is merged where it lies, however large it is.  A source row without a key
    names no row and is left out.
    """
    changed = latest_row(source.where((F.col(check_col) >= F.lit(since)) & F.col(key).isNotNull()), [key], [F.col(check_col)])
    news = changed.select(F.col(key).alias("_key"), F.struct(*[F.col(c) for c in base.columns]).alias("_new")).repartition(buckets, "_key")
    kept = latest_row(base, [key], [F.col(check_col)]).select(F.col(key).alias("_of"), F.struct(*[F.col(c) for c in base.columns]).alias("_old"))
    joined = kept.join(news, F.col("_of") == F.col("_key"), "full")
    newer = F.col("_old").isNull() | F.coalesce(F.col(f"_new.{check_col}") >= F.col(f"_old.{check_col}"), F.col("_new").isNotNull())
    return joined.select(F.when(newer, F.col("_new")).otherwise(F.col("_old")).alias("_row")).select("_row.*")


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new snapshot folder (failing if it exists) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
