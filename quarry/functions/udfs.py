"""User functions: SQL-defined functions, vectorised Python functions, user aggregates.

Functions that can be written as a SQL expression are registered with
``CREATE TEMPORARY FUNCTION ... RETURN``: they are inlined into the plan and
need no Python worker.  Python code runs as Arrow-batched pandas functions,
never row by row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register ``name(params) RETURNS returns RETURN body`` for SQL text in this session."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_staff_functions(spark: SparkSession) -> None:
    """``name_len(s)``: Unicode code points of ``s``; ``is_adult(age)``: age 18 or over."""
    register_sql_function(spark, "name_len", "s STRING", "INT", "char_length(s)")
    register_sql_function(spark, "is_adult", "age INT", "BOOLEAN", "age >= 18")


def name_len(c: Column | str) -> Column:
    """Column form of ``name_len``: code points, NULL for NULL."""
    return F.char_length(c).cast("int")


def is_adult(c: Column | str) -> Column:
    """Column form of ``is_adult``: NULL for a NULL age."""
    col = F.col(c) if isinstance(c, str) else c
    return col >= 18


def vectorized_udf(fn: Callable, return_type: str):
    """Wrap a pandas-Series function as an Arrow-batched column function."""
    return F.pandas_udf(fn, return_type)


def user_aggregate(spark: SparkSession, name: str, fn: Callable, return_type: str):
    """Register a pandas grouped aggregate (Series -> scalar) for DataFrames and SQL.

    Spark hands such a function the whole group at once; prefer built-in
    aggregates, which combine partially before the shuffle.
    """
    agg = F.pandas_udf(fn, return_type)
    spark.udf.register(name, agg)
    return agg
