"""Gift billing reports over ``bill_records`` (rows of monthly bill tables).

``bill_month`` names the monthly table a row came from and ``id`` is the row
id within it; together they identify a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_day
from quarry.functions.text import double_text
from quarry.operators.aggregates import combine_by_key
from quarry.operators.joins import full_join_keep_empty
from quarry.operators.windows import lag_lead
from quarry.sources.tables import read_table

BILL_COLUMNS = ["id", "bill_month", "gid", "srcuid", "dstuid", "dstnickname", "amount", "created_at"]


def _bills(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bill_records")


def chunked_fold_by_key(bills: DataFrame) -> DataFrame:
    """Per gift id, sender ids folded within each month (by id), then across months.

    Within a month the first sender gives ``v_`` and each later one appends
    ``@v``; month results are joined by ``$`` in month order.
    """
    return combine_by_key(bills, "gid", "srcuid", "bill_month", "id")


CHUNKED_FOLD_BY_KEY_SQL = """
WITH c AS (SELECT gid, bill_month, list(CAST(srcuid AS VARCHAR) ORDER BY id) AS v FROM bill_records GROUP BY gid, bill_month),
f AS (SELECT gid, bill_month,
             v[1] || '_' || CASE WHEN len(v) > 1 THEN '@' || array_to_string(v[2:], '@') ELSE '' END AS part FROM c)
SELECT gid, string_agg(part, '$' ORDER BY bill_month) AS folded FROM f GROUP BY gid
"""


def daily_volume_lag_lead(bills: DataFrame) -> DataFrame:
    """Daily amount totals beside the previous (0.0 first) and next day's totals.

    The unpartitioned window runs over one row per day, after the
    aggregation, so its input is bounded by the calendar.
    """
    daily = bills.groupBy(utc_day("created_at").alias("day")).agg(F.sum("amount").alias("volume"))
    return lag_lead(daily, "volume", ["day"], lag_default=0.0, lag_name="prev_volume", lead_name="next_volume")


DAILY_VOLUME_LAG_LEAD_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, sum(amount) AS volume FROM bill_records GROUP BY 1)
SELECT day, volume, lag(volume, 1, 0.0) OVER (ORDER BY day) AS prev_volume, lead(volume) OVER (ORDER BY day) AS next_volume
FROM d
"""


def combine_global_totals(orders: DataFrame, bills: DataFrame, channel: str = "web", month: str = "202605") -> DataFrame:
    """One channel's order total beside one month's bill total, kept when a side is empty.

    Each side is a grouped total over one filter value, so it has at most one
    row; the condition-less full join keeps the row of a non-empty side.
    """
    left = orders.where(F.col("channel") == channel).groupBy("channel").agg(F.sum("price").alias("order_total"))
    right = bills.where(F.col("bill_month") == month).groupBy("bill_month").agg(F.sum("amount").alias("bill_total"))
    return full_join_keep_empty(left, right).select("order_total", "bill_total")


COMBINE_GLOBAL_TOTALS_SQL = """
WITH l AS (SELECT sum(price) AS order_total FROM shop_orders WHERE channel = 'web' GROUP BY channel),
r AS (SELECT sum(amount) AS bill_total FROM bill_records WHERE bill_month = '202605' GROUP BY bill_month)
SELECT order_total, bill_total FROM l FULL OUTER JOIN r ON true
"""


def daily_gift_totals(bills: DataFrame) -> DataFrame:
    """Text rows (a, b, c) = (UTC day, gid, total amount) for export.

    Groups whose amounts are all NULL are left out, so no ``NULL`` text is
    written; totals use the shortest round-trip decimal form.
    """
    per_day = bills.groupBy(utc_day("created_at").cast("string").alias("a"), F.col("gid").cast("string").alias("b")).agg(
        F.sum("amount").alias("_total")
    )
    return per_day.where(F.col("_total").isNotNull()).select("a", "b", double_text("_total").alias("c"))


EXPORT_DAILY_GIFTS_JDBC_SQL = """
SELECT strftime(timezone('UTC', created_at), '%Y-%m-%d') AS a, CAST(gid AS VARCHAR) AS b, CAST(sum(amount) AS VARCHAR) AS c
FROM bill_records GROUP BY 1, 2 HAVING sum(amount) IS NOT NULL
"""


def receiver_statement(bills: DataFrame) -> DataFrame:
    """Each receiver's gifts per month: latest known nickname, gifts, distinct senders and total amount.

    All columns are partial aggregates, so a receiver with very many gifts is
    reduced before the shuffle; senders are deduplicated first.
    """
    named = F.col("dstnickname").isNotNull()
    per_sender = bills.groupBy("bill_month", "dstuid", "srcuid").agg(
        F.max(F.when(named, F.struct("id", "dstnickname"))).alias("name"), F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    return per_sender.groupBy("bill_month", "dstuid").agg(
        F.max("name")["dstnickname"].alias("nickname"), F.sum("n").alias("gifts"), F.count("srcuid").alias("senders"), F.sum("amount").alias("total")
    )


RECEIVER_STATEMENT_SQL = """
SELECT bill_month, dstuid, arg_max(dstnickname, id) FILTER (WHERE dstnickname IS NOT NULL) AS nickname,
       count(*) AS gifts, count(DISTINCT srcuid) AS senders, sum(amount) AS total
FROM bill_records GROUP BY bill_month, dstuid
"""


def most_frequent_nickname(bills: DataFrame, month: str) -> str | None:
    """The most frequent non-NULL receiver nickname of a month (ties: smallest text)."""
    row = (
        bills.where((F.col("bill_month") == month) & F.col("dstnickname").isNotNull())
        .groupBy("dstnickname")
        .count()
        .orderBy(F.col("count").desc(), F.col("dstnickname").asc())
        .first()
    )
    return row[0] if row else None


def receiver_bills(table: DataFrame, nick: str) -> DataFrame:
    """(gid, srcuid, dstuid) of rows whose receiver nickname equals ``nick`` exactly.

    Written as a filter plus a projection on the source table so that a JDBC
    or Parquet source evaluates both (``PushedFilters`` and a three-column
    read schema in the plan).
    """
    return table.where(F.col("dstnickname") == F.lit(nick)).select("gid", "srcuid", "dstuid")


# -- jobs over a data set folder -----------------------------------------------------


def chunked_fold_by_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Per gift id, sender ids folded within each month (by id), then across months.

    Reads the tables of the data set folder ``root``; see :func:`chunked_fold_by_key`.
    """
    return chunked_fold_by_key(_bills(spark, root))


def daily_volume_lag_lead_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily amount totals beside the previous (0.0 first) and next day's totals.

    Reads the tables of the data set folder ``root``; see :func:`daily_volume_lag_lead`.
    """
    return daily_volume_lag_lead(_bills(spark, root))


def combine_global_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """One channel's order total beside one month's bill total, kept when a side is empty.

    Reads the tables of the data set folder ``root``; see :func:`combine_global_totals`.
    """
    return combine_global_totals(read_table(spark, root, "shop_orders"), _bills(spark, root))
