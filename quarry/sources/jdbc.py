"""Relational databases over JDBC: pushed-down reads, sharded imports, appends.

Every read hands the database as much of the work as it can evaluate: column
pruning and simple filters are pushed by Spark's JDBC source, and
:func:`read_jdbc_query` sends a whole subquery.  Connection settings
(``url``, ``user``, ``password``, ``driver``) are always arguments and never
stored in the catalog.

Monthly shard tables are imported through a *shard reader*: a function of
(table, last imported id) returning the rows above that id.  A JDBC shard
reader runs the id filter in the database; any other source that evaluates
the filter itself (a Parquet scan with pushed filters, for instance) can
stand in for it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

ShardReader = Callable[[str, int], DataFrame]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a table; with a numeric ``partition_column`` and bounds, in parallel.

    Filters and column selections applied to the result are pushed into the
    database's query (``PushedFilters`` in the plan).
    """
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of ``query``, evaluated entirely by the database as an aliased subquery."""
    return spark.read.jdbc(url, f"({query}) pushed_query", properties=dict(properties or {}))


def id_ranges(id_col: str, lo: int | None, hi: int | None, n: int) -> list[str]:
    """Conditions that part the rows into at most ``n`` ranges of ids of equal width.

    Every row meets exactly one of them, also one without an id or with an id
    beyond ``lo`` and ``hi`` (rows that came after these were looked up).
    """
    if lo is None or hi is None:
        return ["1 = 1"]
    bounds = sorted({lo + (hi - lo + 1) * k // n for k in range(1, n)} - {lo})
    if not bounds:
        return ["1 = 1"]
    between = [f"{id_col} >= {a} AND {id_col} < {b}" for a, b in zip(bounds, bounds[1:])]
    return [f"{id_col} < {bounds[0]} OR {id_col} IS NULL", *between, f"{id_col} >= {bounds[-1]}"]


def jdbc_shard_reader(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None, id_col: str = "id", connections: int = 8
) -> ShardReader:
    """A shard reader that runs ``id > last`` inside the database.

    The database is asked for the smallest and largest id above ``last``; the
    rows between are read over up to ``connections`` connections at once, each
    for a range of ids.
    """

    def read(table: str, last_id: int) -> DataFrame:
        above = f"FROM {table} WHERE {id_col} > {int(last_id)}"
        lo, hi = read_jdbc_query(spark, url, f"SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi {above}", properties).first()
        ranges = id_ranges(id_col, None if lo is None else int(lo), None if hi is None else int(hi), connections)
        return spark.read.jdbc(url, f"(SELECT * {above}) pushed_query", predicates=ranges, properties=dict(properties or {}))

    return read


def import_shards(read_shard: ShardReader, last_ids: Mapping[str, int]) -> DataFrame:
    """Union of the rows above each shard table's own last imported id.

    One filtered read per shard, combined by column name; duplicates kept.
    """
    if not last_ids:
        raise ValueError("no shard tables given")
    parts: Sequence[DataFrame] = [read_shard(t, last) for t, last in last_ids.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "append",
    column_types: str | None = None,
) -> None:
    """Append (by default) ``df`` to a database table.

    ``column_types`` (for example ``"a VARCHAR(64), b VARCHAR(64)"``) sets the
    column types when the table is created by the write.
    """
    writer = df.write.mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))
