"""Join operators that Spark has no single call for.

* :func:`broadcast_if_small` broadcasts a side only after measuring it.
* :func:`label_matches`, :func:`full_theta_join`, :func:`full_join_keep_empty`
  and :func:`semi_join_on_aggregate` cover the remaining join shapes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Data of a dimension side that may be broadcast to every task.
BROADCAST_MAX_BYTES = 64 << 20


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes: 16 for each column, and the length of its text."""
    sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns]
    return sum(sizes, F.lit(16 * len(df.columns))).cast("bigint")


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> tuple[DataFrame, bool]:
    """Hint ``df`` for broadcast when its rows take at most ``max_bytes``.

    Measuring runs the side's plan once; use it only on dimension-sized inputs
    (lookup lists, aggregated keys).  A larger side is returned unhinted
    and joins by shuffle.
    """
    small = (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= max_bytes
    return (F.broadcast(df) if small else df), small


def label_matches(
    left: DataFrame, right: DataFrame, on: str, marker: str, label: str = "matched", distinct_right: bool = False
) -> DataFrame:
    """Left join that adds ``label`` = 1 for a row that found a match, else 0.

    ``marker`` is a right-side column that is never NULL on a real match (the
    right join key works); the label does not depend on other right columns
    being NULL.  One output row per match, as a left join gives; with
    ``distinct_right`` only the right keys are joined, once each, so every
    left row appears exactly once with its label.
    """
    if distinct_right:
        right = right.select(on).distinct()
    r = right.withColumn("_lm_hit", F.lit(1))
    out = left.join(r, on, "left")
    return out.withColumn(label, F.coalesce(F.col("_lm_hit"), F.lit(0))).drop("_lm_hit")


def full_theta_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Full outer join of two single-column key sets on ``left != right``.

    Written as the inner inequality join plus the rows of each side that have
    no unequal partner.  A value has no unequal partner only when the other
    side is empty or holds just that one value, so the unmatched rows come
    from two small aggregates rather than from tracking matches inside a
    nested loop.  The inner part broadcasts the measured smaller side; its
    size is the size of the answer.
    """
    lv = left.select(F.col(left_col).alias("_ft_l"))
    rv = right.select(F.col(right_col).alias("_ft_r"))
    l_small, l_ok = broadcast_if_small(lv, broadcast_max_bytes)
    if l_ok:
        inner = rv.join(l_small, F.col("_ft_l") != F.col("_ft_r"), "inner")
    else:
        r_small, _ = broadcast_if_small(rv, broadcast_max_bytes)
        inner = lv.join(r_small, F.col("_ft_l") != F.col("_ft_r"), "inner")

    # A value has an unequal partner unless the other side's non-NULL values
    # are all equal to it.  NULL is never unequal to anything.
    def summary(df: DataFrame, c: str) -> tuple[int, object]:
        row = df.agg(F.count_distinct(c).alias("n"), F.max(c).alias("only")).first()
        return row["n"], row["only"]

    r_distinct, r_only = summary(rv, "_ft_r")
    l_distinct, l_only = summary(lv, "_ft_l")

    def unmatched(c: str, other_distinct: int, other_only: object) -> Column:
        cond = F.col(c).isNull() | F.lit(other_distinct == 0)
        if other_distinct == 1:
            cond = cond | (F.col(c) == F.lit(other_only))
        return cond

    left_unmatched = lv.where(unmatched("_ft_l", r_distinct, r_only)).select(
        "_ft_l", F.lit(None).cast(rv.schema["_ft_r"].dataType).alias("_ft_r")
    )
    right_unmatched = rv.where(unmatched("_ft_r", l_distinct, l_only)).select(
        F.lit(None).cast(lv.schema["_ft_l"].dataType).alias("_ft_l"), "_ft_r"
    )
    out = inner.select("_ft_l", "_ft_r").unionByName(left_unmatched).unionByName(right_unmatched)
    return out.select(F.col("_ft_l").alias(left_col), F.col("_ft_r").alias(right_col))


def full_join_keep_empty(left: DataFrame, right: DataFrame) -> DataFrame:
    """Side-by-side combination of two at-most-one-row frames.

    A condition-less full outer join: unlike a cross join it keeps the row of
    one side when the other side has no rows.  Both inputs must be global
    aggregates (at most one row each), which bounds the join.
    """
    return left.join(right, F.lit(True), "full")


def semi_join_on_aggregate(detail: DataFrame, qualifying: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``detail`` whose keys appear in ``qualifying`` (a left semi join)."""
    return detail.join(qualifying.select(*keys), list(keys), "left_semi")
