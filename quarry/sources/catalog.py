"""Catalog tables: partitioned Parquet tables, partition overwrites, copies.

Tables are Spark data source tables (``USING parquet``) at an explicit
location, so they live in shared storage and work with the in-memory catalog
as well as with a Hive metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import session_settings

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_partitioned_table(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    partition_cols: Sequence[str],
    location: str | None = None,
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a Parquet table partitioned by ``partition_cols``.

    ``schema_ddl`` lists every column, partition columns last.  Running it
    again leaves an existing table and its data untouched.
    """
    parts = ", ".join(f"`{c}`" for c in partition_cols)
    loc = f" LOCATION {_sql_text(location)}" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({schema_ddl}) USING parquet PARTITIONED BY ({parts}){loc}"
    )


def conform_to_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Reorder and cast ``df``'s columns (matched by name) to ``table``'s schema."""
    target = spark.table(table).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace exactly the partitions present in ``df``; others keep their files.

    ``insertInto`` ignores a per-write overwrite option, so the session's
    partition overwrite mode is switched to dynamic for the write and then
    restored.
    """
    data = conform_to_table(spark, df, table)
    with session_settings(spark, {_OVERWRITE_MODE: "dynamic"}):
        data.write.insertInto(table, overwrite=True)


def overwrite_one_partition(
    spark: SparkSession, df: DataFrame, table: str, spec: dict[str, str]
) -> None:
    """Replace one static partition (``spec`` maps partition column to value).

    ``df`` holds the data columns of the table (partition columns, if present,
    are ignored).  Only the named partition's files are replaced, even if
    ``df`` is empty.
    """
    target = spark.table(table).schema
    data_cols = [f for f in target.fields if f.name not in spec]
    view = f"_overwrite_src_{abs(hash((table, tuple(spec.items())))) % 10**9}"
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in data_cols]).createOrReplaceTempView(view)
    part = ", ".join(f"`{k}` = {_sql_text(v)}" for k, v in spec.items())
    cols = ", ".join(f"`{f.name}`" for f in data_cols)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION ({part}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def insert_into(spark: SparkSession, df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append to (or replace) an existing table, matching columns by name."""
    conform_to_table(spark, df, table).write.insertInto(table, overwrite=overwrite)


def copy_table(spark: SparkSession, source: DataFrame, target: str) -> DataFrame:
    """Replace ``target`` by a table with all rows of ``source``; returns the new table.

    The new table is created from the query under a name of its own.  The old
    one is dropped once that has succeeded, with its data if the catalog
    manages them, and the new one takes its name.  So a failed copy leaves the
    target whole, and ``source`` may read it.  The warehouse must not hold a
    folder of the target's name that the catalog doesn't know.
    """
    staged = f"{target}_{uuid.uuid4().hex}"
    source.writeTo(_quote(staged)).using("parquet").create()
    spark.sql(f"DROP TABLE IF EXISTS {_quote(target)}")
    spark.sql(f"ALTER TABLE {_quote(staged)} RENAME TO {_quote(target)}")
    return spark.table(target)


def inspect_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a catalog table as (col_name, data_type), in table order.

    Lists the databases and the tables of the table's database first, as a
    catalog browser does, and fails early when the table is missing.  Types
    use the catalog's lower-case names.
    """
    db, _, short = name.rpartition(".")
    databases = [r[0] for r in spark.sql("SHOW DATABASES").collect()]
    if db and db not in databases:
        raise ValueError(f"no database {db!r}")
    listed = spark.sql(f"SHOW TABLES IN {_quote(db)}" if db else "SHOW TABLES").collect()
    if short not in {r["tableName"] for r in listed}:
        raise ValueError(f"no table {name!r}")
    described = spark.sql(f"DESCRIBE TABLE {_quote(name)}")
    # DESCRIBE appends partition details after a line starting with '#'.
    rows = described.collect()
    cut = next((i for i, r in enumerate(rows) if r["col_name"].startswith("#")), len(rows))
    return spark.createDataFrame([(r["col_name"], r["data_type"]) for r in rows[:cut]], "col_name STRING, data_type STRING")


def ingest_table(spark: SparkSession, source: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Append all rows of ``source`` (a remote table, for instance) to a catalog table.

    The table is created with the source's columns when missing; connection
    settings of the source stay with the caller and never enter the catalog.
    Returns the table.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    loc = f" LOCATION {_sql_text(location)}" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({cols}) USING parquet{loc}")
    insert_into(spark, source, table, overwrite=False)
    return spark.table(table)


def preview_table(spark: SparkSession, name: str, n: int = 20) -> DataFrame:
    """Up to ``n`` rows of a catalog table (any rows, as a quick look)."""
    return spark.table(name).limit(n)
