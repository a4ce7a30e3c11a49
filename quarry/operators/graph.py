"""Groups in a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group) of every linked node: ``group`` is the smallest node that links lead to.

    ``links`` has two integer columns; their direction, repeated links and
    links of a node with itself don't matter.

    Every node starts with its own number.  In each round it takes the
    smallest number among its neighbours, then that of the node so named, which
    doubles the distance covered: a chain of n links takes about log n
    rounds.  Each round is checkpointed, and ends the search if it changed
    nothing.  All joins are sort-merge joins: broadcasting the groups in every
    round would send the whole table through the driver many times.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = links.select(a.alias("node"), b.alias("other")).where(a != b)
    edges = reliable_checkpoint(pairs.union(pairs.select("other", "node")).distinct())
    groups = edges.select("node", F.col("node").alias("group")).distinct()
    named = lambda df: df.select(F.col("node").alias("of"), F.col("group").alias("its")).hint("merge")
    total = None
    while True:
        near = edges.join(named(groups), F.col("other") == F.col("of")).groupBy(F.col("node").alias("at")).agg(F.min("its").alias("near"))
        hooked = groups.join(near.hint("merge"), F.col("node") == F.col("at")).select("node", F.least("group", "near").alias("group"))
        groups = reliable_checkpoint(hooked.join(named(hooked), F.col("group") == F.col("of")).select("node", F.col("its").alias("group")))
        before, total = total, groups.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return groups
