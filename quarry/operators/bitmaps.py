"""Exact distinct counts that can be stored and added up: bitmaps of integer keys.

A key is one bit of the bitmap of its bucket, 32,768 consecutive keys.  Bitmaps
of several days, tasks or tables are joined by ``OR``, which plain distinct
counts don't allow.  They are small where keys are dense, as numbers given in
turn are; a bucket takes 4 KB at most, however many rows it stands for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_bitmaps(df: DataFrame, groups: Sequence[Column | str], key: str) -> DataFrame:
    """The distinct values of ``key`` in each group: (``groups``, bucket, bitmap).

    A NULL key has a bucket of its own, NULL.  Each task makes its own bitmaps
    before the shuffle, so a frequent key or group is no burden.
    """
    bucket = F.bitmap_bucket_number(F.col(key)).alias("bucket")
    return df.groupBy(*groups, bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col(key))).alias("bitmap"))


def count_keys(bitmaps: DataFrame, groups: Sequence[Column | str], name: str = "count") -> DataFrame:
    """Distinct keys per group, over any number of :func:`key_bitmaps`; NULL counts as one key."""
    columns = [F.col(g) if isinstance(g, str) else g for g in groups]
    joined = bitmaps.groupBy(*columns, "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    keys = F.when(F.col("bucket").isNull(), 1).otherwise(F.bitmap_count("bitmap"))
    return joined.groupBy(*joined.columns[: len(columns)]).agg(F.sum(keys).alias(name))
