"""Aggregate operators beyond a single built-in call.

All of them are expressed with built-in aggregate functions, so Spark runs
a partial aggregate in every task before the shuffle (map-side combine).
Ordered collections sort a list of structs on the group's final row; element
order never depends on arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sorted_struct_list(fields: Sequence[Column | str], keep: Column | None = None, asc: bool = True) -> Column:
    """Aggregate: the group's rows as a list of structs sorted field by field.

    Fields compare in the order given, NULL before any value when ascending.
    ``keep`` filters rows (a row failing it is left out).  The result is an
    empty array for a group with no kept row.
    """
    s = F.struct(*[_col(f) for f in fields])
    if keep is not None:
        s = F.when(keep, s)
    return F.sort_array(F.collect_list(s), asc=asc)


def ordered_values(value: Column | str, order_by: Sequence[Column | str], keep: Column | None = None) -> Column:
    """Aggregate: ``value`` of each row, ordered by ``order_by`` then the value.

    NULL values stay as elements (use ``keep`` to drop rows).
    """
    fields = [_col(c).alias(f"_o{i}") for i, c in enumerate(order_by)] + [_col(value).alias("_v")]
    return F.transform(sorted_struct_list(fields, keep), lambda x: x["_v"])


def aligned_lists(order_by: Sequence[str], values: Sequence[str]) -> list[Column]:
    """Aggregates: one list per column of ``values`` whose positions match.

    One sorted list of structs is collected and each field projected out, so
    NULL values keep their positions (separate ``collect_list`` calls would
    drop them and lose alignment).
    """
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)] + [
        F.col(v).alias(f"_v{i}") for i, v in enumerate(values)
    ]
    rows = sorted_struct_list(fields)

    def field(name: str):
        return lambda x: x[name]

    return [F.transform(rows, field(f"_v{i}")).alias(v) for i, v in enumerate(values)]


def string_agg(value: Column | str, sep: str, order_by: Sequence[Column | str] | None = None) -> Column:
    """Aggregate: non-NULL values joined by ``sep`` in a defined order.

    A group whose values are all NULL gives ``''`` (not NULL).
    """
    v = _col(value)
    keys = list(order_by) if order_by else []
    return F.array_join(ordered_values(v, keys, keep=v.isNotNull()), sep)


def prefixed_string_agg(
    value: Column | str, sep: str, order_by: Sequence[Column | str], null_text: str = "null"
) -> Column:
    """Aggregate: ``sep`` written before every value (``|i1|i2``); NULL as ``null_text``."""
    vals = ordered_values(value, order_by)
    return F.array_join(F.transform(vals, lambda x: F.concat(F.lit(sep), F.coalesce(x, F.lit(null_text)))), "")


def fold_text(values: Column, first_suffix: str, sep: str) -> Column:
    """Fold an ordered array of text: the first value plus ``first_suffix``,
    then ``sep`` + value for each later one (``['1', '2']`` → ``1_@2``)."""
    head = F.concat(F.get(values, 0), F.lit(first_suffix))
    rest = F.array_join(F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(1))), sep)
    return F.when(F.size(values) > 1, F.concat(head, F.lit(sep), rest)).otherwise(head)


def combine_by_key(
    df: DataFrame,
    key: str,
    value: Column | str,
    chunk: str,
    order_by: str,
    first_suffix: str = "_",
    within_sep: str = "@",
    across_sep: str = "$",
) -> DataFrame:
    """Two-level fold: combine values within each (key, chunk), then merge chunks.

    Within a chunk, rows are taken by ``order_by`` and folded with
    :func:`fold_text`; chunk results are then joined by ``across_sep`` in
    chunk order.  The chunk column makes the result independent of physical
    partitioning.  Returns (key, folded).
    """
    per_chunk = df.groupBy(key, chunk).agg(
        fold_text(ordered_values(_col(value).cast("string"), [order_by]), first_suffix, within_sep).alias("_part")
    )
    return per_chunk.groupBy(key).agg(
        F.array_join(ordered_values("_part", [chunk]), across_sep).alias("folded")
    )


def geometric_mean(c: Column | str) -> Column:
    """Aggregate: geometric mean computed in logs, so it never overflows.

    NULLs are skipped; no values gives NULL; any zero gives 0.0; an odd number
    of negative values gives NaN; otherwise exp(mean(ln|x|)).
    """
    x = _col(c)
    n = F.count(x)
    zeros = F.count_if(x == 0)
    negatives = F.count_if(x < 0)
    mean_log = F.avg(F.when(x != 0, F.ln(F.abs(x))))
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(zeros > 0, F.lit(0.0))
        .when(negatives % 2 == 1, F.lit(float("nan")))
        .otherwise(F.exp(mean_log))
    )


def dispersion(c: Column | str, prefix: str = "") -> list[Column]:
    """Aggregates: sample and population deviation and variance of ``c``.

    Sample statistics are NULL for fewer than two values.
    """
    x = _col(c)
    return [
        F.stddev_samp(x).alias(f"{prefix}stddev_samp"),
        F.stddev_pop(x).alias(f"{prefix}stddev_pop"),
        F.var_samp(x).alias(f"{prefix}var_samp"),
        F.var_pop(x).alias(f"{prefix}var_pop"),
    ]


def time_dispersion(ts: Column | str, unit: str = "seconds", anchor: str | None = None, prefix: str = "") -> list[Column]:
    """Aggregates: dispersion of a timestamp, in epoch seconds or in days.

    ``unit="days"`` measures whole days before ``anchor`` (a date text,
    default today) instead of seconds.
    """
    t = _col(ts)
    if unit == "seconds":
        x = F.unix_timestamp(t).cast("double")
    elif unit == "days":
        ref = F.to_date(F.lit(anchor)) if anchor else F.current_date()
        x = F.datediff(ref, F.to_date(t)).cast("double")
    else:
        raise ValueError("unit must be 'seconds' or 'days'")
    return dispersion(x, prefix)


def conditional_ratio(cond: Column) -> Column:
    """Aggregate: rows where ``cond`` holds over all rows (NULL counts as false)."""
    return (F.count_if(F.coalesce(cond, F.lit(False))) / F.count(F.lit(1))).cast("double")


def both_positive_flag(a: Column, b: Column) -> Column:
    """1 when both (aggregated) values are greater than 0, else 0; NULL gives 0."""
    return F.when((a > 0) & (b > 0), F.lit(1)).otherwise(F.lit(0))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "cnt") -> DataFrame:
    """Keys that occur on more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def latest_row(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], name: str = "_latest") -> DataFrame:
    """One whole row per key: the row with the greatest ``order_cols``.

    Implemented as ``max`` of a struct that starts with the ordering values,
    a partial aggregate: a key repeated in every task is reduced before the
    shuffle.  Ties on the ordering values are broken by the remaining
    columns, so the pick is deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias(name))
    return best.select(*keys, *[F.col(f"{name}.{c}").alias(c) for c in others])
