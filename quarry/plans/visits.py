"""Page view reports over ``site_visits``: new visitors, partitioned archive, site pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_day
from quarry.functions.dates import date_parts
from quarry.operators.joins import full_theta_join
from quarry.session import scratch_path
from quarry.sources.files import write_partitioned
from quarry.sources.tables import read_table


def _visits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_visits")


def new_visitors(visits: DataFrame) -> DataFrame:
    """Users counted on the UTC day of their first visit (any site).

    First day per user is a ``min`` aggregate, combined in every task before
    the shuffle, so the very active user costs one row per task.
    """
    first = visits.groupBy("user_id").agg(F.min(utc_day("visit_time")).alias("day"))
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("new_visitors"))


NEW_VISITORS_SQL = """
WITH f AS (SELECT user_id, min(CAST(timezone('UTC', visit_time) AS DATE)) AS day FROM site_visits GROUP BY user_id)
SELECT day, count(*) AS new_visitors FROM f GROUP BY day
"""


def new_visitors_per_site(visits: DataFrame) -> DataFrame:
    """Users counted on the first UTC day they visit each site."""
    first = visits.groupBy("site", "user_id").agg(F.min(utc_day("visit_time")).alias("day"))
    return first.groupBy("site", "day").agg(F.count(F.lit(1)).alias("new_visitors"))


NEW_VISITORS_PER_SITE_SQL = """
WITH f AS (SELECT site, user_id, min(CAST(timezone('UTC', visit_time) AS DATE)) AS day FROM site_visits GROUP BY site, user_id)
SELECT site, day, count(*) AS new_visitors FROM f GROUP BY site, day
"""

VISIT_ARCHIVE_SCHEMA = (
    "visit_time TIMESTAMP, user_id STRING, page STRING, referrer STRING, site STRING, year INT, month INT, day INT"
)


def archive_visits(visits: DataFrame, path: str) -> DataFrame:
    """Append page views under site/year/month/day folders, one file per folder per write.

    Returns the archive read back (all writes so far).
    """
    dated = visits.select("visit_time", "user_id", "page", "referrer", "site", *date_parts(utc_day("visit_time")))
    write_partitioned(dated, path, ["site", "year", "month", "day"], mode="append")
    spark = visits.sparkSession
    return spark.read.schema(VISIT_ARCHIVE_SCHEMA).parquet(path)


WRITE_PARTITIONED_VISITS_SQL = """
SELECT visit_time, user_id, page, referrer, site,
       CAST(year(timezone('UTC', visit_time)) AS INTEGER) AS year, CAST(month(timezone('UTC', visit_time)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', visit_time)) AS INTEGER) AS day
FROM site_visits
"""


def site_pairs_not_equal(visits: DataFrame) -> DataFrame:
    """Full outer join of distinct sites with distinct referrers on inequality."""
    sites = visits.select("site").distinct()
    referrers = visits.where(F.col("referrer").isNotNull()).select("referrer").distinct()
    return full_theta_join(sites, referrers, "site", "referrer")


SITE_PAIRS_NOT_EQUAL_SQL = """
WITH s AS (SELECT DISTINCT site FROM site_visits), r AS (SELECT DISTINCT referrer FROM site_visits WHERE referrer IS NOT NULL)
SELECT s.site, r.referrer FROM s FULL OUTER JOIN r ON s.site <> r.referrer
"""


def new_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    """Users counted on the UTC day of their first visit (any site).

    Reads the tables of the data set folder ``root``; see :func:`new_visitors`.
    """
    return new_visitors(_visits(spark, root))


def new_visitors_per_site_job(spark: SparkSession, root: str) -> DataFrame:
    """Users counted on the first UTC day they visit each site.

    Reads the tables of the data set folder ``root``; see :func:`new_visitors_per_site`.
    """
    return new_visitors_per_site(_visits(spark, root))


def write_partitioned_visits_job(spark: SparkSession, root: str) -> DataFrame:
    """Append page views under site/year/month/day folders, one file per folder per write.

    Reads the tables of the data set folder ``root``; see :func:`archive_visits`.
    """
    return archive_visits(_visits(spark, root), scratch_path(spark, "visit-archive"))


def site_pairs_not_equal_job(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join of distinct sites with distinct referrers on inequality.

    Reads the tables of the data set folder ``root``; see :func:`site_pairs_not_equal`.
    """
    return site_pairs_not_equal(_visits(spark, root))
