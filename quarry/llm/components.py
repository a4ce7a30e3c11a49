"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Tie every node of ``links`` (u > v) to the smallest it is linked with."""
    both = links.union(links.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("of"), F.least("u", "m").alias("m"))
    upper = both.join(smallest, F.col("u") == F.col("of")).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = upper.groupBy("u").agg(F.min("v").alias("m"))
    rest = upper.join(least.withColumnRenamed("u", "of"), F.col("u") == F.col("of")).filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rest.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for linked nodes other than their component's smallest.

    ``links`` has two integer columns.  Each pass ties nodes to ever smaller
    ones, until every node is tied to the smallest that it can reach; the number
    of passes grows with the logarithm of a component's size.
    """
    a, b = (F.col(c) for c in links.columns)
    now = reliable_checkpoint(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct())
    state = None
    while True:
        found = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if found == state:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component"))
        now, state = reliable_checkpoint(_towards_smallest(now)), found
