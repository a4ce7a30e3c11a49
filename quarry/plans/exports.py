"""File exports and maintenance jobs: CSV exports, compaction, keyed snapshots, SQL on files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import scratch_path
from quarry.sources import files
from quarry.sources.keyed import write_keyed_table
from quarry.sources.tables import read_table, table_path


def export_single_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders as exactly one CSV file with one header line, read back as text."""
    folder = scratch_path(spark, "orders-csv")
    target = f"{folder}/orders.csv"
    files.write_single_csv(read_table(spark, root, "shop_orders"), target)
    return files.read_csv_text(spark, target)


EXPORT_SINGLE_CSV_SQL = """
SELECT order_id, member_id, m_code, order_time, CAST(price AS VARCHAR) AS price, CAST(qty AS VARCHAR) AS qty, channel
FROM shop_orders
"""


def export_csv_parts_job(spark: SparkSession, root: str) -> DataFrame:
    """Order lines as pipe-delimited CSV parts with a header each, read back as text."""
    target = scratch_path(spark, "order-lines-csv")
    files.write_csv(read_table(spark, root, "order_lines"), target, sep="|", header=True, mode="overwrite")
    return files.read_csv_text(spark, target, sep="|")


EXPORT_CSV_PARTS_SQL = """
SELECT order_id, item_id, item_name, brand, category, item_time, CAST(price AS VARCHAR) AS price,
       CAST(quantity AS VARCHAR) AS quantity, CAST(discount AS VARCHAR) AS discount
FROM order_lines
"""


def compact_login_files_job(spark: SparkSession, root: str, n_files: int = 4) -> DataFrame:
    """Rewrite the login file as ``n_files`` balanced files and read them back."""
    return files.compact_files(
        spark, table_path(root, "login_log"), scratch_path(spark, "login-compacted"), "parquet", n_files
    )


COMPACT_LOGIN_FILES_SQL = "SELECT logtime, account_id, ip FROM login_log"


def sql_over_parquet_path_job(spark: SparkSession, root: str) -> DataFrame:
    """Address blocks per country, counted by SQL run straight on the Parquet path."""
    return files.query_files(
        spark, "parquet", table_path(root, "ip_blocks"),
        "SELECT country, count(*) AS blocks FROM {src} GROUP BY country",
    )


SQL_OVER_PARQUET_PATH_SQL = "SELECT country, count(*) AS blocks FROM ip_blocks GROUP BY country"


def keyed_trip_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each trip record per partition path, written as a keyed table."""
    trips = read_table(spark, root, "trip_records")
    return write_keyed_table(trips, scratch_path(spark, "trip-table"), "uuid", "ts", "partitionpath")


KEYED_TRIP_SNAPSHOT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY partitionpath, uuid
                                        ORDER BY ts DESC, rider DESC, driver DESC, fare DESC NULLS LAST, begin_lat DESC,
                                                 begin_lon DESC, end_lat DESC, end_lon DESC) AS rn FROM trip_records)
SELECT uuid, ts, partitionpath, rider, driver, fare, begin_lat, begin_lon, end_lat, end_lon FROM r WHERE rn = 1
"""
