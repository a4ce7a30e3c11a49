"""Hourly page views and visitors per site, kept up to date from a stream of page views.

Views come in any order, some days late, and some several times.  So no
watermark closes an hour: every view is stored by its day, and each micro-batch
counts the hours that it touches anew, from the stored views of their days.
What a micro-batch writes replaces what the same one wrote before, so a stop
in between neither loses nor repeats views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_day
from quarry.operators.aggregates import latest_row
from quarry.session import scratch_path
from quarry.sources.files import path_exists
from quarry.sources.tables import read_table, table_path

VIEW = ["visit_time", "user_id", "site", "page", "referrer"]
VIEWS_SCHEMA = "visit_time TIMESTAMP, user_id STRING, site STRING, page STRING, referrer STRING, day DATE, batch BIGINT"
REPORT_SCHEMA = "site STRING, hour TIMESTAMP, views BIGINT, visitors BIGINT, batch BIGINT"


def hourly_traffic(views: DataFrame) -> DataFrame:
    """(site, hour, views, visitors) per UTC hour; rows that are equal in all columns are one view."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("visit_time") / 3600) * 3600)
    once = views.select(*VIEW).distinct().withColumn("hour", hour)
    per_user = once.groupBy("site", "hour", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("site", "hour").agg(F.sum("n").alias("views"), F.count("user_id").alias("visitors"))


HOURLY_TRAFFIC_SQL = """
SELECT site, timezone('UTC', date_trunc('hour', timezone('UTC', visit_time))) AS hour, count(*) AS views, count(DISTINCT user_id) AS visitors
FROM (SELECT DISTINCT visit_time, user_id, site, page, referrer FROM site_visits) GROUP BY 1, 2
"""


def update_traffic(batch: DataFrame, batch_id: int, store: str) -> None:
    """Add a micro-batch's views to ``store`` and write the new counts of the hours that they lie in."""
    spark = batch.sparkSession

    def replace(rows: DataFrame, name: str, *folders: str) -> None:
        tagged = rows.withColumn("batch", F.lit(int(batch_id)))
        tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders, "batch").parquet(f"{store}/{name}")

    dated = batch.select(*VIEW).distinct().withColumn("day", utc_day("visit_time")).where(F.col("day").isNotNull())
    replace(dated.hint("rebalance", "day"), "views", "day")
    stored = spark.read.schema(VIEWS_SCHEMA).parquet(f"{store}/views")
    touched = stored.where(F.col("batch") == int(batch_id))
    days = [r.day for r in touched.select("day").distinct().collect()]
    hours = hourly_traffic(touched).select("site", "hour")
    replace(hourly_traffic(stored.where(F.col("day").isin(days))).join(hours, ["site", "hour"], "left_semi"), "report")


def run_site_traffic(visits: DataFrame, store: str, checkpoint: str) -> None:
    """Bring the report in ``store`` up to date with a streaming DataFrame of page views, until it is consumed."""
    query = (
        visits.writeStream.foreachBatch(lambda batch, batch_id: update_traffic(batch, batch_id, store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_traffic(spark: SparkSession, store: str) -> DataFrame:
    """The report as it stands: each hour's latest counts."""
    if not path_exists(spark, f"{store}/report"):
        return spark.createDataFrame([], REPORT_SCHEMA).drop("batch")
    report = spark.read.schema(REPORT_SCHEMA).parquet(f"{store}/report")
    return latest_row(report, ["site", "hour"], [F.col("batch")]).select("site", "hour", "views", "visitors")


def hourly_site_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream a folder's page views into a new report; returns it after the last of them."""
    work = scratch_path(spark, "site-traffic")
    schema = read_table(spark, root, "site_visits").schema
    # A glob keeps the single table file readable by the directory-based file source.
    visits = spark.readStream.schema(schema).parquet(table_path(root, "site_visits")[:-1] + "[t]")
    run_site_traffic(visits, f"{work}/store", f"{work}/checkpoint")
    return current_traffic(spark, f"{work}/store")
