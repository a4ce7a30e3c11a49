"""Reports on what follows what: sessions, purchases, country changes, staff versions, items and words that go together.

A user, member or account may hold a large share of all rows, so sequences are
cut by time or numbered by a range-partitioned sort before anything needs one
task per key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_day
from quarry.functions.parsing import is_strict_timestamp
from quarry.functions.udfs import user_aggregate
from quarry.operators.windows import group_row_number
from quarry.plans.logins import geolocate_logins_job
from quarry.plans.orders import joined_lines
from quarry.session import scratch_path
from quarry.sources.files import write_parquet
from quarry.sources.tables import read_table

SESSION_GAP_S = 1800
HOP_S = 3600
# Length of the periods in which hops are looked for, in times the longest hop.
PERIOD_HOPS = 4
CHUNK_ROWS = 10_000


def visit_sessions(visits: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Each user's page views in sessions that end after ``gap_s`` seconds without a view.

    Sessions are first found within each day, then those that meet across
    midnight are joined, so a very active user is spread over the days.
    Views without a time form one session without times.
    """
    at = F.unix_micros("visit_time")
    views = visits.select("user_id", "site", at.alias("at"), utc_day("visit_time").alias("day"))
    by_day = Window.partitionBy("user_id", "day").orderBy("at")
    before = F.lag("at").over(by_day)
    starts = F.when(before.isNull() | (F.col("at") - before > gap_s * 1_000_000), F.col("at"))
    local = views.withColumn("opens", starts).withColumn("start", F.max("opens").over(by_day))
    parts = local.groupBy("user_id", "start", "site").agg(F.max("at").alias("end"), F.count(F.lit(1)).alias("views"))
    by_user = Window.partitionBy("user_id").orderBy("start")
    last = F.max("end").over(by_user.rangeBetween(Window.unboundedPreceding, -1))
    opens = F.when(last.isNull() | (F.col("start") - last > gap_s * 1_000_000), F.col("start"))
    joined = parts.withColumn("opens", opens).withColumn("session", F.max("opens").over(by_user.rangeBetween(Window.unboundedPreceding, 0)))
    found = joined.groupBy("user_id", "session").agg(F.max("end").alias("end"), F.sum("views").alias("views"), F.count_distinct("site").alias("sites"))
    return found.select("user_id", F.timestamp_micros("session").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "views", "sites")


VISIT_SESSIONS_SQL = """
WITH g AS (SELECT *, lag(visit_time) OVER (PARTITION BY user_id ORDER BY visit_time NULLS FIRST) AS before FROM site_visits),
s AS (SELECT *, sum(CASE WHEN visit_time IS NOT NULL AND (before IS NULL OR visit_time - before > INTERVAL 30 MINUTE) THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY visit_time NULLS FIRST) AS session FROM g)
SELECT user_id, min(visit_time) AS session_start, max(visit_time) AS session_end, count(*) AS views, count(DISTINCT site) AS sites
FROM s GROUP BY user_id, session
"""


def page_transitions(visits: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Where users go from each page: (from_site, from_page, to_site, to_page, moves, share).

    A page is taken without its query string; the next view counts if it comes
    within ``gap_s`` seconds, else the user leaves (to_site and to_page NULL).
    Views are put in order within each day; a day's last view finds the next
    day's first, so a very active user is spread over the days.  Views without
    a time lead nowhere.
    """
    at, page = F.unix_micros("visit_time"), F.substring_index("page", "?", 1)
    views = visits.select("user_id", utc_day("visit_time").alias("day"), at.alias("at"), "site", page.alias("page")).distinct()
    view = F.struct("at", "site", "page")
    following = F.lead(view).over(Window.partitionBy("user_id", "day").orderBy("at", "site", "page"))
    ordered = views.withColumn("next", F.when(F.col("at").isNotNull(), following))
    firsts = views.groupBy(F.col("user_id").alias("of"), F.date_sub("day", 1).alias("before")).agg(F.min(view).alias("first"))
    last = ordered.where(F.col("next").isNull()).drop("next").join(firsts, F.col("user_id").eqNullSafe(F.col("of")) & (F.col("day") == F.col("before")), "left")
    both = ordered.where(F.col("next").isNotNull()).unionByName(last.select(*views.columns, F.col("first").alias("next")))
    to = F.when(F.col("next.at") - F.col("at") <= gap_s * 1_000_000, F.col("next"))
    moves = both.select(F.col("site").alias("from_site"), F.col("page").alias("from_page"), to["site"].alias("to_site"), to["page"].alias("to_page"))
    counts = moves.groupBy(*moves.columns).agg(F.count(F.lit(1)).alias("moves"))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_site", "from_page")))


PAGE_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT user_id, visit_time AS t, site, split_part(page, '?', 1) AS page FROM site_visits),
n AS (SELECT *, lead(t) OVER w AS t2, lead(site) OVER w AS site2, lead(page) OVER w AS page2 FROM v
      WINDOW w AS (PARTITION BY user_id ORDER BY t, site, page)),
m AS (SELECT site AS from_site, page AS from_page, CASE WHEN t2 - t <= INTERVAL 30 MINUTE THEN site2 END AS to_site,
             CASE WHEN t2 - t <= INTERVAL 30 MINUTE THEN page2 END AS to_page FROM n),
c AS (SELECT from_site, from_page, to_site, to_page, count(*) AS moves FROM m GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_site, from_page) AS share FROM c
"""


def items_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of items in one order: how many orders hold both, and how much more often than by chance (lift)."""
    held = lines.where(F.col("item_id").isNotNull() & F.col("order_id").isNotNull()).select("order_id", "item_id").distinct()
    per_item = held.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(F.count_distinct("order_id").alias("total")).scalar()
    a = held.select("order_id", F.col("item_id").alias("item_a"))
    b = held.select("order_id", F.col("item_id").alias("item_b"))
    pairs = a.join(b, "order_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))
    pairs = pairs.join(per_item.select(F.col("item_id").alias("item_a"), F.col("n").alias("n_a")), "item_a")
    pairs = pairs.join(per_item.select(F.col("item_id").alias("item_b"), F.col("n").alias("n_b")), "item_b")
    lift = F.col("orders").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("item_a", "item_b", "orders", lift.alias("lift"))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, item_id FROM order_lines WHERE item_id IS NOT NULL AND order_id IS NOT NULL),
n AS (SELECT item_id, count(*) AS n FROM h GROUP BY item_id),
p AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.item_id < b.item_id GROUP BY 1, 2)
SELECT item_a, item_b, orders, CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM h) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN n x ON x.item_id = item_a JOIN n y ON y.item_id = item_b
"""


def login_country_hops(located: DataFrame, within_s: int = HOP_S) -> DataFrame:
    """Successive logins of an account within ``within_s`` seconds that share no country.

    Each account's time is cut into periods, so that a very active one is
    spread over many tasks.  A hop may begin at the end of the period before,
    so stops that close to the next period are shown to it too.
    """
    known = located.where(F.col("account_id").isNotNull() & (F.trim("country") != ""))
    at = F.unix_seconds(F.concat("logtime", F.lit("Z")).cast("timestamp"))
    period_of = lambda seconds: F.floor(seconds / (PERIOD_HOPS * within_s))
    periods = F.array_distinct(F.array(period_of(at), period_of(at + within_s)))
    stops = known.groupBy("account_id", "logtime").agg(F.collect_set("country").alias("countries"))
    # Dealt before their other columns are added, which the shuffle would carry as well.
    stops = stops.withColumn("period", F.explode(periods)).repartition("account_id", "period").withColumn("at", at)
    before = F.lag(F.struct("logtime", "countries", "at")).over(Window.partitionBy("account_id", "period").orderBy("at"))
    hops = stops.withColumn("before", before).where((F.col("period") == period_of(F.col("at"))) & (F.col("at") - F.col("before.at") <= within_s))
    hops = hops.where(~F.arrays_overlap("before.countries", "countries"))
    pairs = hops.select("account_id", F.col("before.logtime").alias("from_time"), F.explode("before.countries").alias("from_country"), F.col("logtime").alias("to_time"), "countries")
    return pairs.select("account_id", "from_time", "from_country", "to_time", F.explode("countries").alias("to_country"))


def member_purchase_sequence(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each member's purchases numbered in time order, with the days since the one before."""
    bought = joined_lines(orders, lines).where(F.col("item_id").isNotNull()).select("member_id", "order_id", "item_id", "item_time")
    order = [F.col(c).asc_nulls_first() for c in ("item_time", "item_id", "order_id")]
    day = F.when(is_strict_timestamp("item_time"), F.substring("item_time", 1, 10).cast("date"))
    placed = group_row_number(bought, ["member_id"], order, "position").withColumn("day", day)
    before = placed.select(F.col("member_id").alias("of"), (F.col("position") + 1).alias("next"), F.col("day").alias("last_day"))
    met = placed.join(before, F.col("member_id").eqNullSafe(F.col("of")) & (F.col("position") == F.col("next")), "left")
    return met.select("member_id", "position", "order_id", "item_id", "item_time", F.datediff("day", "last_day").alias("days_since"))


MEMBER_PURCHASE_SEQUENCE_SQL = r"""
WITH j AS (SELECT o.member_id, o.order_id, l.item_id, l.item_time,
                  CASE WHEN regexp_full_match(l.item_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                       THEN CAST(try_strptime(l.item_time, '%Y-%m-%d %H:%M:%S') AS DATE) END AS day
           FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id WHERE l.item_id IS NOT NULL)
SELECT member_id, row_number() OVER w AS position, order_id, item_id, item_time, CAST(day - lag(day) OVER w AS INTEGER) AS days_since
FROM j WINDOW w AS (PARTITION BY member_id ORDER BY item_time NULLS FIRST, item_id, order_id)
"""


def staff_change_history(base: DataFrame, delta: DataFrame, rejects: str) -> DataFrame:
    """All versions of every employee with the period in which each held.

    Change rows replace base rows of the same employee and time.  Different
    versions of one time all stay and are marked as conflicts.  Change rows
    without a time are written to the folder ``rejects``.
    """
    values = ["empid", "name", "dept", "age", "salary", "cr_date"]
    write_parquet(delta.where(F.col("cr_date").isNull()), rejects)
    changes = delta.where(F.col("cr_date").isNotNull()).select(*values).distinct()
    keys = changes.select(F.col("empid").alias("e"), F.col("cr_date").alias("d")).distinct()
    kept = base.select(*values).join(keys, F.col("empid").eqNullSafe(F.col("e")) & (F.col("cr_date") == F.col("d")), "left_anti")
    versions = kept.union(changes)
    row = F.struct("name", "dept", "age", "salary")
    times = versions.groupBy(F.col("empid").alias("e"), F.col("cr_date").alias("d")).agg((F.min(row) != F.max(row)).alias("conflict"))
    later = F.lead("d").over(Window.partitionBy("e").orderBy("d"))
    times = times.withColumn("valid_to", F.when(F.col("d").isNotNull(), later))
    met = versions.join(times, F.col("empid").eqNullSafe(F.col("e")) & F.col("cr_date").eqNullSafe(F.col("d")))
    return met.select("empid", "name", "dept", "age", "salary", F.col("cr_date").alias("valid_from"), "valid_to", "conflict")


STAFF_CHANGE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT empid, name, dept, age, salary, cr_date FROM staff_delta WHERE cr_date IS NOT NULL),
v AS (SELECT * FROM d UNION ALL
      SELECT empid, name, dept, age, salary, cr_date FROM staff_base b
      WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.empid IS NOT DISTINCT FROM b.empid AND d.cr_date = b.cr_date)),
t AS (SELECT empid, cr_date, count(DISTINCT {'n': name, 'd': dept, 'a': age, 's': salary}) > 1 AS conflict FROM v GROUP BY empid, cr_date),
n AS (SELECT *, CASE WHEN cr_date IS NOT NULL THEN lead(cr_date) OVER (PARTITION BY empid ORDER BY cr_date NULLS FIRST) END AS valid_to FROM t)
SELECT v.empid, name, dept, age, salary, v.cr_date AS valid_from, valid_to, conflict
FROM v JOIN n ON v.empid IS NOT DISTINCT FROM n.empid AND v.cr_date IS NOT DISTINCT FROM n.cr_date
"""


LOG_PARTS = "array<struct<member_id: string, n: double, zeros: double, negatives: double, logs: double>>"


def _log_parts(members: pd.Series, values: pd.Series) -> list[dict]:
    """Of each member's numbers: how many, how many zeros and negatives, and the sum of the others' logarithms."""
    x = values.to_numpy(np.float64)
    given = ~np.isnan(x)
    logs = np.log(np.abs(x), out=np.zeros(len(x)), where=given & (x != 0))
    parts = pd.DataFrame({"n": given * 1.0, "zeros": (x == 0) * 1.0, "negatives": (x < 0) * 1.0, "logs": logs})
    sums = parts.groupby(members.to_numpy(object), dropna=False).sum()
    names = [None if pd.isna(m) else m for m in sums.index]
    return [{"member_id": m, **p} for m, p in zip(names, sums.to_dict("records"), strict=True)]


def member_geometric_mean(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """Geometric mean of each member's prices from a user-defined aggregate, ``log_parts`` in SQL text.

    The aggregate is called once for ``CHUNK_ROWS`` rows, whoever's they are,
    as a call costs far more than a row; its results are then added up per
    member, so no worker loads a whole member.
    """
    user_aggregate(spark, "log_parts", _log_parts, LOG_PARTS)
    chunk = F.floor(F.monotonically_increasing_id() / CHUNK_ROWS)
    priced = orders.select("member_id", F.col("price").cast("double").alias("price"), chunk.alias("chunk"))
    parts = spark.sql("SELECT inline(p) FROM (SELECT log_parts(member_id, price) AS p FROM {priced} GROUP BY chunk)", priced=priced)
    n, zeros, negatives, logs = (F.sum(c) for c in ("n", "zeros", "negatives", "logs"))
    mean = F.when(n == 0, None).when(zeros > 0, 0.0).when(negatives % 2 == 1, float("nan")).otherwise(F.exp(logs / n))
    return parts.groupBy("member_id").agg(mean.alias("gm"))


def words_per_media_type(spark: SparkSession, folder: str) -> DataFrame:
    """Uses of each word per media type, from text files in ``media_type=...`` folders.

    Words are split at single spaces.  Types are compared in lower case
    without outer spaces; blank ones count as none.
    """
    lines = spark.read.schema("value STRING, media_type STRING").text(folder)
    kind = F.nullif(F.lower(F.trim("media_type")), F.lit(""))
    words = lines.select(kind.alias("media_type"), F.explode(F.split("value", " ")).alias("word")).where("word != ''")
    return words.groupBy("media_type", "word").agg(F.count(F.lit(1)).alias("count"))


def visit_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of all page views of the data set folder ``root``."""
    return visit_sessions(read_table(spark, root, "site_visits"))


def page_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Which pages users open next from each page, and how often they leave; see :func:`page_transitions`."""
    return page_transitions(read_table(spark, root, "site_visits"))


def items_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    """Item pairs over all order lines of the data set folder ``root``."""
    return items_bought_together(read_table(spark, root, "order_lines"))


def login_country_hops_job(spark: SparkSession, root: str) -> DataFrame:
    """Country hops among all geolocated logins of the data set folder ``root``."""
    return login_country_hops(geolocate_logins_job(spark, root))


def member_purchase_sequence_job(spark: SparkSession, root: str) -> DataFrame:
    """Numbered purchases of all members of the data set folder ``root``."""
    return member_purchase_sequence(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_lines"))


def staff_change_history_job(spark: SparkSession, root: str) -> DataFrame:
    """All staff versions of the data set folder ``root``; undated changes go to a new scratch folder."""
    return staff_change_history(read_table(spark, root, "staff_base"), read_table(spark, root, "staff_delta"), scratch_path(spark, "undated-staff"))


def member_geometric_mean_job(spark: SparkSession, root: str) -> DataFrame:
    """Geometric mean price of all members of the data set folder ``root``."""
    return member_geometric_mean(spark, read_table(spark, root, "shop_orders"))
