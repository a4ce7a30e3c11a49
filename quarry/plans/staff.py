"""Staff snapshot jobs: incremental merge, table copies, name checks, SQL functions."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.udfs import register_staff_functions
from quarry.session import scratch_path
from quarry.sources import catalog
from quarry.sources.keyed import merge_bucketed, write_bucketed
from quarry.sources.tables import read_table

STAFF_DDL = "empid BIGINT, name STRING, dept STRING, age INT, salary DOUBLE, cr_date TIMESTAMP"
STAFF_BUCKETS = 16
MERGE_SINCE = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _base(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff_base")


def name_predicate_counts(staff: DataFrame) -> DataFrame:
    """Rows matching each name predicate, showing NULL and empty-string behaviour.

    ``name = NULL`` is a comparison with NULL and so never true.
    """
    name = F.col("name")
    return staff.agg(
        F.count_if(name.isNotNull()).alias("not_null"),
        F.count_if(name != "").alias("not_empty"),
        F.count_if(name == F.lit(None).cast("string")).alias("eq_null"),
        F.count_if(name.contains("ven")).alias("contains_ven"),
        F.count_if(name.like("%ar%")).alias("like_ar"),
        F.count_if(~name.like("%ar%")).alias("not_like_ar"),
        F.count_if(name.rlike(".*e.*")).alias("regex_e"),
    )


NAME_PREDICATE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE name IS NOT NULL) AS not_null,
       count(*) FILTER (WHERE name <> '') AS not_empty,
       count(*) FILTER (WHERE name = NULL) AS eq_null,
       count(*) FILTER (WHERE contains(name, 'ven')) AS contains_ven,
       count(*) FILTER (WHERE name LIKE '%ar%') AS like_ar,
       count(*) FILTER (WHERE name NOT LIKE '%ar%') AS not_like_ar,
       count(*) FILTER (WHERE regexp_matches(name, 'e')) AS regex_e
FROM staff_base
"""


def name_length_adult(spark: SparkSession, staff: DataFrame) -> DataFrame:
    """Name length and adulthood per employee, through the SQL functions."""
    register_staff_functions(spark)
    staff.createOrReplaceTempView("staff_for_functions")
    return spark.sql(
        "SELECT empid, name_len(name) AS name_len, is_adult(age) AS is_adult FROM staff_for_functions"
    )


NAME_LENGTH_ADULT_SQL = """
SELECT empid, CAST(length(name) AS INTEGER) AS name_len, age >= 18 AS is_adult FROM staff_base
"""


def merge_staff(snapshot: DataFrame, delta: DataFrame, since: datetime = MERGE_SINCE) -> DataFrame:
    """Staff rows changed since ``since`` merged into the snapshot, latest change winning."""
    return merge_bucketed(snapshot, delta, "empid", "cr_date", since, STAFF_BUCKETS)


INCREMENTAL_MERGE_STAFF_SQL = """
WITH src AS (SELECT *, 1 AS s FROM staff_delta WHERE cr_date >= TIMESTAMPTZ '2026-03-01 00:00:00+00'),
u AS (SELECT *, 0 AS s FROM staff_base UNION ALL SELECT * FROM src),
r AS (SELECT *, row_number() OVER (PARTITION BY empid ORDER BY cr_date DESC, s DESC, name DESC NULLS LAST,
                                   dept DESC, age DESC NULLS LAST, salary DESC) AS rn FROM u)
SELECT empid, name, dept, age, salary, cr_date FROM r WHERE rn = 1
"""


def incremental_merge_staff_job(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows changed since ``since`` merged into the snapshot, latest change winning.

    The staff table is imported as a bucketed snapshot; the merge writes the
    next one beside it, in the same buckets.  See :func:`merge_staff`.
    """
    folder = scratch_path(spark, "staff-snapshot")
    name = "staff_snapshot_" + folder.rsplit("-", 1)[-1]
    snapshot = write_bucketed(_base(spark, root), f"{name}_0", f"{folder}/0", "empid", STAFF_BUCKETS)
    merged = merge_staff(snapshot, read_table(spark, root, "staff_delta"))
    return write_bucketed(merged, f"{name}_1", f"{folder}/1", "empid", STAFF_BUCKETS, placed=True)


def name_predicate_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows matching each name predicate, showing NULL and empty-string behaviour.

    Reads the tables of the data set folder ``root``; see :func:`name_predicate_counts`.
    """
    return name_predicate_counts(_base(spark, root))


def name_length_adult_job(spark: SparkSession, root: str) -> DataFrame:
    """Name length and adulthood per employee, through the SQL functions.

    Reads the tables of the data set folder ``root``; see :func:`name_length_adult`.
    """
    return name_length_adult(spark, _base(spark, root))


def copy_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace a catalog table with a full copy of the staff table."""
    return catalog.copy_table(spark, _base(spark, root), f"staff_copy_{uuid.uuid4().hex[:12]}")


COPY_TABLE_SQL = "SELECT empid, name, dept, age, salary, cr_date FROM staff_base"
