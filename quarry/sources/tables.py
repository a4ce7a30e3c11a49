"""Loading the workload's Parquet tables from a folder.

A data set is a folder holding one ``<name>.parquet`` per table.  Raw text
inputs (logins and address blocks) are read with a declared all-text schema,
so a file with typed columns is rejected instead of silently re-interpreted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw text inputs, as they arrive from CSV exports.
LOGIN_LOG_SCHEMA = "logtime STRING, account_id STRING, ip STRING"
IP_BLOCKS_SCHEMA = "ip_start STRING, ip_end STRING, country STRING, province STRING"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in the data set folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read one table of a data set folder, optionally with a declared schema."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_login_log(spark: SparkSession, root: str) -> DataFrame:
    """Raw login lines, every column text."""
    return read_table(spark, root, "login_log", LOGIN_LOG_SCHEMA)


def read_ip_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Raw address blocks, every column text."""
    return read_table(spark, root, "ip_blocks", IP_BLOCKS_SCHEMA)
