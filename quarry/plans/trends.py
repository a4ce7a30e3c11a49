"""Reports that follow use over time or over groups: tags, trips, returning visitors, revenue.

Every report aggregates partially before its first shuffle.  Windows run over
aggregated rows only, at most one per day and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import epoch_text, utc_day
from quarry.functions.parsing import strict_timestamp
from quarry.session import scratch_path
from quarry.sources.files import write_parquet
from quarry.sources.tables import read_table

DAY_MS = 86_400_000


def media_tag_counts(docs: DataFrame) -> DataFrame:
    """Uses of each tag within each media type, and the distinct documents that have it.

    NULL types and NULL tags are groups of their own.
    """
    uses = docs.select("media_type", F.explode("tags").alias("tag"), "doc_id")
    per_doc = uses.groupBy("media_type", "tag", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("media_type", "tag").agg(F.sum("n").alias("uses"), F.count("doc_id").alias("docs"))


MEDIA_TAG_COUNTS_SQL = """
SELECT media_type, tag, count(*) AS uses, count(DISTINCT doc_id) AS docs
FROM (SELECT media_type, doc_id, unnest(tags) AS tag FROM media_docs) GROUP BY media_type, tag
"""


def trip_daily_rollup(trips: DataFrame, levels: int = 3) -> DataFrame:
    """Distinct trips and drivers per UTC day, overall (level 0) and at each level of the place path.

    ``partitionpath`` names a place from the widest to the narrowest part; a
    path with fewer parts than ``levels`` has no place at the deeper ones.
    """
    parts = F.split("partitionpath", "/")
    places = [F.struct(F.lit(0).alias("level"), F.lit("").alias("place"))]
    for k in range(1, levels + 1):
        place = F.when(F.size(parts) >= k, F.array_join(F.slice(parts, 1, k), "/"))
        places.append(F.struct(F.lit(k).alias("level"), place.alias("place")))
    day = F.date_from_unix_date(F.floor(F.col("ts") / DAY_MS).cast("int")).cast("string")
    placed = trips.select(day.alias("day"), "uuid", "driver", F.inline(F.array(*places))).where(F.col("place").isNotNull())
    return placed.groupBy("day", "level", "place").agg(
        F.count_distinct("uuid").alias("trips"), F.count_distinct("driver").alias("drivers")
    )


TRIP_DAILY_ROLLUP_SQL = """
WITH t AS (SELECT strftime(make_timestamp(CAST(ts AS BIGINT) * 1000), '%Y-%m-%d') AS day, uuid, driver,
                  str_split(partitionpath, '/') AS p FROM trip_records),
l AS (SELECT CAST(unnest([0, 1, 2, 3]) AS INTEGER) AS level),
x AS (SELECT day, uuid, driver, level,
             CASE WHEN level = 0 THEN '' WHEN len(p) >= level THEN array_to_string(p[1:level], '/') END AS place FROM t, l)
SELECT day, level, place, count(DISTINCT uuid) AS trips, count(DISTINCT driver) AS drivers
FROM x WHERE place IS NOT NULL GROUP BY day, level, place
"""


def driver_day_sheet(trips: DataFrame) -> DataFrame:
    """When each driver was first and last active on each UTC day, their trips and longest break in seconds.

    All versions of a trip show its driver active, but count as one trip.  A
    break lies between two successive times of one day.  The window holds one
    driver's day.
    """
    second = F.floor(F.col("ts") / 1000)
    times = trips.select("driver", F.substring(epoch_text(second), 1, 10).alias("day"), second.alias("s"), "uuid").distinct()
    gap = F.col("s") - F.lag("s").over(Window.partitionBy("driver", "day").orderBy("s"))
    return times.withColumn("gap", gap).groupBy("driver", "day").agg(
        epoch_text(F.min("s")).alias("first_time"), epoch_text(F.max("s")).alias("last_time"),
        F.count_distinct("uuid").alias("trips"), F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_break"),
    )


DRIVER_DAY_SHEET_SQL = """
WITH t AS (SELECT driver, uuid, CAST(floor(ts / 1000) AS BIGINT) AS s FROM trip_records),
d AS (SELECT driver, uuid, s, strftime(make_timestamp(s * 1000000), '%Y-%m-%d') AS day FROM t),
g AS (SELECT *, s - lag(s) OVER (PARTITION BY driver, day ORDER BY s) AS gap FROM d)
SELECT driver, day, strftime(make_timestamp(min(s) * 1000000), '%Y-%m-%d %H:%M:%S') AS first_time,
       strftime(make_timestamp(max(s) * 1000000), '%Y-%m-%d %H:%M:%S') AS last_time,
       count(DISTINCT uuid) AS trips, coalesce(max(gap), 0) AS longest_break
FROM g GROUP BY driver, day
"""


def visitor_retention(visits: DataFrame) -> DataFrame:
    """Of the users first seen on each UTC day, how many come back each number of days later."""
    days = visits.where(F.col("visit_time").isNotNull()).select("user_id", utc_day("visit_time").alias("day")).distinct()
    seen = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    back = seen.groupBy("first_day", F.datediff("day", "first_day").alias("days_after")).agg(F.count(F.lit(1)).alias("visitors"))
    group = F.max(F.when(F.col("days_after") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return back.withColumn("share", F.col("visitors") / group)


VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(timezone('UTC', visit_time) AS DATE) AS day FROM site_visits WHERE visit_time IS NOT NULL),
s AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM d),
c AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS visitors FROM s GROUP BY 1, 2)
SELECT first_day, days_after, visitors,
       CAST(visitors AS DOUBLE) / max(CASE WHEN days_after = 0 THEN visitors END) OVER (PARTITION BY first_day) AS share
FROM c
"""


def category_revenue_trend(lines: DataFrame) -> DataFrame:
    """Revenue per day and item category, with that of the seven days up to it.

    Lines without a price, a quantity or a real time are left out.
    """
    priced = lines.where(F.col("price").isNotNull() & F.col("quantity").isNotNull() & strict_timestamp("item_time").isNotNull())
    amount = F.col("price").cast("decimal(25,12)") * F.col("quantity").cast("decimal(12,0)")
    daily = priced.groupBy(F.to_date(F.substring("item_time", 1, 10)).alias("day"), "category").agg(F.sum(amount).alias("revenue"))
    week = Window.partitionBy("category").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "day", "category", F.col("revenue").cast("double"), F.sum("revenue").over(week).cast("double").alias("revenue_7d")
    )


CATEGORY_REVENUE_TREND_SQL = """
WITH d AS (SELECT TRY_CAST(substr(item_time, 1, 10) AS DATE) AS day, category, sum(CAST(price AS DECIMAL(20,6)) * quantity) AS revenue
           FROM order_lines
           WHERE price IS NOT NULL AND quantity IS NOT NULL
             AND regexp_full_match(item_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(item_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
           GROUP BY 1, 2)
SELECT day, category, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY category ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_7d
FROM d
"""


def media_tag_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Tag counts of the media documents in the folder ``root``."""
    return media_tag_counts(read_table(spark, root, "media_docs"))


def trip_daily_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips and drivers of the trip records in the folder ``root``."""
    return trip_daily_rollup(read_table(spark, root, "trip_records"))


def driver_day_sheet_job(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's first and last time, trips and longest break per UTC day; see :func:`driver_day_sheet`."""
    return driver_day_sheet(read_table(spark, root, "trip_records"))


def visitor_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Returning visitors among the page views in the folder ``root``."""
    return visitor_retention(read_table(spark, root, "site_visits"))


def category_revenue_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Category revenue of the order lines in the folder ``root``, written as Parquet and read back."""
    folder = scratch_path(spark, "category-revenue")
    write_parquet(category_revenue_trend(read_table(spark, root, "order_lines")), folder, mode="overwrite")
    return spark.read.parquet(folder)
