"""Column expressions that render values as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c: Column | str) -> Column:
    """A DOUBLE as plain decimal text that always shows a fraction digit.

    Values between 1e-3 and 1e7 use the shortest round-trip form of the cast
    (``100.0``, ``39.87``).  Outside that band the cast would switch to
    scientific notation (``1.0E7``), so the value goes through an exact
    decimal and trailing zeros are trimmed down to one fraction digit.  A value
    that the decimal cannot hold exactly keeps the scientific form.
    NaN and the infinities keep their names; NULL stays NULL.
    """
    c = _col(c)
    plain = c.cast("string")
    a = F.abs(c)
    exact = F.regexp_replace(
        F.regexp_replace(c.try_cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    scientific = (a >= F.lit(1e7)) | ((a < F.lit(1e-3)) & (a > F.lit(0.0)))
    finite = ~F.isnan(c) & (a != F.lit(float("inf")))
    return F.when(finite & scientific & (exact.cast("double") == c), exact).otherwise(plain)


def prefixed_join(values: Column, sep: str, null_text: str = "null") -> Column:
    """Concatenate an array with ``sep`` written before every element.

    ``[i1, i2]`` with ``|`` gives ``|i1|i2``; a NULL element is written as
    ``null_text``; an empty array gives ``''``.
    """
    return F.array_join(
        F.transform(values, lambda v: F.concat(F.lit(sep), F.coalesce(v, F.lit(null_text)))), ""
    )
