"""Shop analytics over ``shop_orders`` and ``order_lines``.

Per-member and per-order collections, deduplication, rankings, totals and
dispersion statistics.  Each report is a function of DataFrames plus a job
that reads a data set folder.  ``*_SQL`` constants state the same results in
SQL over tables named like the inputs; the tests compare both.

Scale notes.  Group keys are skewed (one member holds about 3% of orders);
every aggregate here is a built-in with a partial (map-side) phase, so a hot
key is reduced inside each task before the shuffle.  Lists that the reports
return (items of a member, lines of an order) are part of the answer and
therefore as large as the group; no list is built that the answer does not
need.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.dates import day_diff
from quarry.functions.parsing import day_of, day_or_datetime
from quarry.functions.text import double_text
from quarry.operators import aggregates as A
from quarry.operators.joins import label_matches
from quarry.operators.windows import gap_to_max, global_row_number, group_row_number, top_k_per_group
from quarry.session import scratch_path
from quarry.sources.sorted_sets import FileSortedSets
from quarry.sources.tables import read_table

# -- shared SQL fragments ------------------------------------------------------

_SQL_ORDER_TS = (
    "CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(order_time, '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(order_time, '%Y-%m-%d') END"
)
_SQL_JOINED = "shop_orders o JOIN order_lines l ON o.order_id = l.order_id"


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


def joined_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join of orders and their lines on equal order_id text.

    Every matching pair counts: an order id present twice joins its lines
    twice.  Only the columns the reports use are carried.
    """
    return orders.select("order_id", "member_id").join(
        lines.select("order_id", "item_id", "item_time"), "order_id", "inner"
    )


# -- collections per member / order --------------------------------------------


def member_item_lists(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per member, item ids bought (duplicates kept) by item_time, then item_id."""
    j = joined_lines(orders, lines)
    return j.groupBy("member_id").agg(
        A.ordered_values("item_id", ["item_time"], keep=F.col("item_id").isNotNull()).alias("items")
    )


MEMBER_ITEM_LISTS_SQL = f"""
SELECT o.member_id,
       coalesce(list(l.item_id ORDER BY l.item_time, l.item_id) FILTER (WHERE l.item_id IS NOT NULL),
                []::VARCHAR[]) AS items
FROM {_SQL_JOINED}
GROUP BY o.member_id
"""


def member_order_history(orders: DataFrame) -> DataFrame:
    """Per member, every order as a (order_time, order_id, price) struct, sorted."""
    return orders.groupBy("member_id").agg(
        A.sorted_struct_list(["order_time", "order_id", "price"]).alias("history")
    )


MEMBER_ORDER_HISTORY_SQL = """
SELECT member_id,
       list({'order_time': order_time, 'order_id': order_id, 'price': price}
            ORDER BY order_time NULLS FIRST, order_id NULLS FIRST, price NULLS FIRST) AS history
FROM shop_orders GROUP BY member_id
"""


def order_aligned_lists(lines: DataFrame) -> DataFrame:
    """Per order, item, price and quantity lists whose positions are the same line."""
    return lines.groupBy("order_id").agg(
        *A.aligned_lists(["item_time", "item_id", "price", "quantity"], ["item_id", "price", "quantity"])
    ).select("order_id", F.col("item_id").alias("items"), F.col("price").alias("prices"), F.col("quantity").alias("quantities"))


ORDER_ALIGNED_LISTS_SQL = """
SELECT order_id,
       list(item_id ORDER BY item_time NULLS FIRST, item_id NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST) AS items,
       list(price ORDER BY item_time NULLS FIRST, item_id NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST) AS prices,
       list(quantity ORDER BY item_time NULLS FIRST, item_id NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST) AS quantities
FROM order_lines GROUP BY order_id
"""


def member_item_sets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per member, the sorted set of distinct [order_id, item_id] pairs."""
    j = joined_lines(orders, lines).where(F.col("item_id").isNotNull())
    return j.groupBy("member_id").agg(F.sort_array(F.collect_set(F.array("order_id", "item_id"))).alias("pairs"))


MEMBER_ITEM_SETS_SQL = f"""
SELECT o.member_id, list_sort(list(DISTINCT [o.order_id, l.item_id])) AS pairs
FROM {_SQL_JOINED} WHERE l.item_id IS NOT NULL GROUP BY o.member_id
"""


def order_item_string(lines: DataFrame) -> DataFrame:
    """Per order, non-NULL item ids sorted and joined by ','; all NULL gives ''."""
    return lines.groupBy("order_id").agg(A.string_agg("item_id", ",", ["item_id"]).alias("items"))


ORDER_ITEM_STRING_SQL = """
SELECT order_id, coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
FROM order_lines GROUP BY order_id
"""


def order_item_prefixed(lines: DataFrame) -> DataFrame:
    """Per order, item ids and brands each written as ``|v1|v2`` (NULL as ``null``)."""
    order = ["item_time", "item_id", "brand"]
    return lines.groupBy("order_id").agg(
        A.prefixed_string_agg("item_id", "|", order).alias("items"),
        A.prefixed_string_agg("brand", "|", order).alias("brands"),
    )


ORDER_ITEM_PREFIXED_SQL = """
SELECT order_id,
       string_agg('|' || coalesce(item_id, 'null'), '' ORDER BY item_time NULLS FIRST, item_id NULLS FIRST, brand NULLS FIRST) AS items,
       string_agg('|' || coalesce(brand, 'null'), '' ORDER BY item_time NULLS FIRST, item_id NULLS FIRST, brand NULLS FIRST) AS brands
FROM order_lines GROUP BY order_id
"""


def render_order_pairs(orders: DataFrame) -> DataFrame:
    """Per member, ``[order_id,price]`` texts ordered by id then price, joined by ','."""
    pair = F.concat(
        F.lit("["), F.col("order_id"), F.lit(","), F.coalesce(double_text("price"), F.lit("null")), F.lit("]")
    )
    rows = orders.where(F.col("order_id").isNotNull())
    return rows.groupBy("member_id").agg(
        F.array_join(A.ordered_values(pair, ["order_id", "price"]), ",").alias("pairs")
    )


RENDER_ORDER_PAIRS_SQL = """
SELECT member_id,
       string_agg('[' || order_id || ',' || coalesce(CAST(price AS VARCHAR), 'null') || ']', ','
                  ORDER BY order_id, price NULLS FIRST) AS pairs
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY member_id
"""


def order_price_lists(orders: DataFrame) -> DataFrame:
    """Per (member, order id), the non-NULL prices recorded, sorted ascending."""
    return orders.groupBy("member_id", "order_id").agg(F.sort_array(F.collect_list("price")).alias("prices"))


ORDER_PRICE_LISTS_SQL = """
SELECT member_id, order_id,
       coalesce(list(price ORDER BY price) FILTER (WHERE price IS NOT NULL), []::DOUBLE[]) AS prices
FROM shop_orders GROUP BY member_id, order_id
"""


def member_order_tuples(orders: DataFrame) -> DataFrame:
    """Per member, [order_id, m_code, price text] arrays ordered by those fields."""
    tup = F.array("order_id", "m_code", double_text("price"))
    return orders.groupBy("member_id").agg(A.ordered_values(tup, ["order_id", "m_code", "price"]).alias("tuples"))


MEMBER_ORDER_TUPLES_SQL = """
SELECT member_id,
       list([order_id, m_code, CAST(price AS VARCHAR)]
            ORDER BY order_id NULLS FIRST, m_code NULLS FIRST, price NULLS FIRST) AS tuples
FROM shop_orders GROUP BY member_id
"""


# -- joins ---------------------------------------------------------------------


def shared_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (item, member) pairs of items bought by more than one member.

    The pairs are deduplicated with partial aggregation; members per item
    are counted by a second aggregate over the pairs (partial as well, so an
    item bought by a large share of all members is not counted in one task),
    and the qualifying items are semi-joined back, where adaptive execution
    splits a hot item's partition.  Both branches read the same shuffle of
    the pairs: the final plan reuses that exchange, so the join runs once.
    """
    pairs = joined_lines(orders, lines).where(F.col("item_id").isNotNull()).select("item_id", "member_id").distinct()
    shared = pairs.groupBy("item_id").agg(F.count("member_id").alias("_members")).where(F.col("_members") > 1)
    return pairs.join(shared.select("item_id"), "item_id", "left_semi")


SHARED_ITEMS_SQL = f"""
WITH p AS (SELECT DISTINCT l.item_id, o.member_id FROM {_SQL_JOINED} WHERE l.item_id IS NOT NULL)
SELECT item_id, member_id FROM p
WHERE item_id IN (SELECT item_id FROM p GROUP BY item_id HAVING count(DISTINCT member_id) > 1)
"""


def repeat_purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Joined rows whose (member, item) occurs more than once, numbered per item by time.

    Repeated (member, item) keys come from a partial count and are
    semi-joined back; the numbering within each item uses
    :func:`group_row_number`, so an item bought by a large share of all
    members is numbered by many tasks, not one.
    """
    j = joined_lines(orders, lines).where(F.col("item_id").isNotNull())
    repeated = A.duplicate_keys(j, ["member_id", "item_id"], "_n").select("member_id", "item_id")
    kept = j.join(repeated, ["member_id", "item_id"], "left_semi")
    order = [F.col("item_time").asc(), F.col("order_id").asc(), F.col("member_id").asc()]
    numbered = group_row_number(kept, ["item_id"], order, "seq")
    return numbered.select("item_id", "member_id", "order_id", "item_time", F.col("seq").cast("int"))


REPEAT_PURCHASES_SQL = f"""
WITH j AS (SELECT l.item_id, o.member_id, o.order_id, l.item_time FROM {_SQL_JOINED} WHERE l.item_id IS NOT NULL),
k AS (SELECT *, count(*) OVER (PARTITION BY member_id, item_id) AS n FROM j)
SELECT item_id, member_id, order_id, item_time,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY item_time, order_id, member_id) AS INTEGER) AS seq
FROM k WHERE n > 1
"""


def order_item_match_flags(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order row left-joined to its lines, with matched = 1 or 0."""
    out = label_matches(orders.select("order_id", "member_id"), lines.select("order_id", "item_id"), "order_id", "order_id")
    return out.select("order_id", "member_id", "item_id", F.col("matched").cast("int"))


ORDER_ITEM_MATCH_FLAGS_SQL = """
SELECT o.order_id, o.member_id, l.item_id, CASE WHEN l.order_id IS NULL THEN 0 ELSE 1 END AS matched
FROM shop_orders o LEFT JOIN order_lines l ON o.order_id = l.order_id
"""

# Merchant code labels: the literal lookup table joined to orders.
CODE_LABELS = [("m1", "north"), ("m2", "south"), ("m3", "east"), ("m4", "west"), ("m5", "online")]


def inline_lookup_join(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """Orders per code of a literal lookup table (inner join, broadcast lookup)."""
    codes = spark.createDataFrame(CODE_LABELS, "m_code STRING, label STRING")
    return (
        orders.select("m_code")
        .join(F.broadcast(codes), "m_code", "inner")
        .groupBy("m_code", "label")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


INLINE_LOOKUP_JOIN_SQL = """
WITH codes(m_code, label) AS (VALUES ('m1', 'north'), ('m2', 'south'), ('m3', 'east'), ('m4', 'west'), ('m5', 'online'))
SELECT c.m_code, c.label, count(*) AS orders FROM shop_orders o JOIN codes c ON o.m_code = c.m_code
GROUP BY c.m_code, c.label
"""


# -- deduplication and row-level reshaping ----------------------------------------


def distinct_member_codes(orders: DataFrame) -> DataFrame:
    """The distinct (member, merchant code) pairs; a NULL code is one value."""
    return orders.select("member_id", "m_code").distinct()


DISTINCT_MEMBER_CODES_SQL = "SELECT DISTINCT member_id, m_code FROM shop_orders"


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids (NULL and '' each one group) found on more than one row, with counts."""
    return A.duplicate_keys(orders, ["order_id"], "cnt")


DUPLICATE_ORDER_IDS_SQL = "SELECT order_id, count(*) AS cnt FROM shop_orders GROUP BY order_id HAVING count(*) > 1"


def collapse_order_lines(lines: DataFrame) -> DataFrame:
    """One row per (order, item): quantities summed, price maxed, lines counted."""
    return lines.groupBy("order_id", "item_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.max("price").alias("price"),
        F.count(F.lit(1)).alias("lines"),
    )


COLLAPSE_ORDER_LINES_SQL = """
SELECT order_id, item_id, CAST(sum(quantity) AS BIGINT) AS quantity, max(price) AS price, count(*) AS lines
FROM order_lines GROUP BY order_id, item_id
"""


def salt_blank_keys(df: DataFrame, key: str, prefix: str = "nomid", row_key: str | None = None) -> DataFrame:
    """Replace NULL or empty ``key`` values by distinct salted keys.

    The suffix is ``row_key``'s text when a unique row key column is given
    (repeatable under any partitioning), else the row's 64-bit id.  It is
    zero-padded so that every salted key is longer than the longest kept key:
    salted keys differ from each other and from every kept key, whatever the
    data holds.  One scalar aggregate (the longest kept key) is computed first.
    """
    c = F.col(key)
    blank = c.isNull() | (c == "")
    longest = df.where(~blank).agg(F.max(F.length(c))).first()[0] or 0
    suffix = F.col(row_key).cast("string") if row_key else F.monotonically_increasing_id().cast("string")
    if row_key:
        widest = df.agg(F.max(F.length(suffix))).first()[0] or 0
        width = max(widest, longest - len(prefix) + 1)
    else:
        width = max(20, longest - len(prefix) + 1)
    salted = F.concat(F.lit(prefix), F.lpad(suffix, width, "0"))
    return df.withColumn(key, F.when(blank, salted).otherwise(c))


def conform_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Re-type columns to the schema in ``ddl``; values that do not fit become NULL.

    Timestamps are read from ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` text as
    UTC; decimals round half up; other casts use ``try_cast``.
    """
    schema = StructType.fromDDL(ddl) if hasattr(StructType, "fromDDL") else df.sparkSession.createDataFrame([], ddl).schema
    cols = []
    for f in schema.fields:
        src = F.col(f.name)
        if f.dataType.typeName() == "timestamp" and dict(df.dtypes)[f.name] == "string":
            cols.append(day_or_datetime(f.name).alias(f.name))
        else:
            cols.append(src.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


ORDERS_DDL = (
    "order_id STRING, member_id STRING, m_code STRING, order_time TIMESTAMP, "
    "price DECIMAL(12,2), qty INT, channel STRING"
)

CONFORM_ORDERS_SCHEMA_SQL = f"""
SELECT order_id, member_id, m_code, CAST({_SQL_ORDER_TS} AS TIMESTAMPTZ) AS order_time,
       TRY_CAST(price AS DECIMAL(12,2)) AS price, qty, channel
FROM shop_orders
"""


def attach_random_score(orders: DataFrame, seed: int = 1, scale: float = 20.0) -> DataFrame:
    """Adds ``score``, uniform in [0, scale) from a seeded generator."""
    return orders.withColumn("score", F.rand(seed) * F.lit(scale))


def price_square_pairs(orders: DataFrame) -> DataFrame:
    """Per row: price, price squared and qty + 1."""
    price = F.col("price")
    return orders.select("order_id", "price", (price * price).alias("price_sq"), (F.col("qty") + 1).alias("qty_plus_one"))


PRICE_SQUARE_PAIRS_SQL = """
SELECT order_id, price, price * price AS price_sq, CAST(qty + 1 AS INTEGER) AS qty_plus_one FROM shop_orders
"""


# -- ranking ------------------------------------------------------------------------

# Tier bands by rank share (label, lowest share, highest share), inclusive;
# shares between bands fall to the default tier.
TIER_BANDS = [("A", "0", "0.01"), ("B", "0.02", "0.03"), ("C", "0.04", "0.06"), ("D", "0.07", "0.09")]
DEFAULT_TIER = "E"


def member_totals(orders: DataFrame, name: str = "total") -> DataFrame:
    """Sum of non-NULL price per member; members without any price left out.

    Summed as exact decimals, so that equal totals tie whatever the order of
    the rows across tasks.
    """
    return (
        orders.groupBy("member_id")
        .agg(F.sum(F.col("price").cast("decimal(38,18)")).cast("double").alias(name), F.count("price").alias("_priced"))
        .where(F.col("_priced") > 0)
        .drop("_priced")
    )


def rank_tiers(orders: DataFrame, bands=TIER_BANDS, default: str = DEFAULT_TIER) -> DataFrame:
    """Rank members by total spend over the whole table and label tiers by rank share.

    ``num`` comes from :func:`global_row_number` (no single-task window).
    Shares are compared exactly, as integers: ``lo <= num / total <= hi``
    holds when ``lo * total <= num <= hi * total``, with the band bounds
    scaled to whole numbers.
    """
    totals = member_totals(orders, "score")
    ranked = global_row_number(totals, [F.col("score").desc(), F.col("member_id").asc()], "num")
    total = ranked.count()
    tier = F.lit(default)
    for label, lo, hi in reversed(bands):
        lo_d, hi_d = Decimal(lo), Decimal(hi)
        scale = 10 ** max(-lo_d.as_tuple().exponent, -hi_d.as_tuple().exponent, 0)
        num = F.col("num") * F.lit(scale)
        inside = (num >= F.lit(int(lo_d * scale) * total)) & (num <= F.lit(int(hi_d * scale) * total))
        tier = F.when(inside, F.lit(label)).otherwise(tier)
    return ranked.select("member_id", "score", "num", tier.alias("tier"))


RANK_TIERS_SQL = """
WITH t AS (SELECT member_id, CAST(sum(CAST(price AS DECIMAL(20,6))) AS DOUBLE) AS score FROM shop_orders GROUP BY member_id HAVING count(price) > 0),
r AS (SELECT member_id, score, row_number() OVER (ORDER BY score DESC, member_id) AS num, count(*) OVER () AS total FROM t)
SELECT member_id, score, num,
       CASE WHEN 100 * num <= total THEN 'A'
            WHEN 100 * num >= 2 * total AND 100 * num <= 3 * total THEN 'B'
            WHEN 100 * num >= 4 * total AND 100 * num <= 6 * total THEN 'C'
            WHEN 100 * num >= 7 * total AND 100 * num <= 9 * total THEN 'D'
            ELSE 'E' END AS tier
FROM r
"""


def top_spenders(orders: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` members with the highest total, by total desc then member id.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``n``); positions are numbered on those ``n`` rows.
    """
    top = member_totals(orders, "total").orderBy(F.col("total").desc(), F.col("member_id").asc()).limit(n)
    w = Window.orderBy(F.col("total").desc(), F.col("member_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "member_id", "total")


TOP_SPENDERS_SQL = """
WITH t AS (SELECT member_id, CAST(sum(CAST(price AS DECIMAL(20,6))) AS DOUBLE) AS total FROM shop_orders GROUP BY member_id HAVING count(price) > 0)
SELECT CAST(row_number() OVER (ORDER BY total DESC, member_id) AS INTEGER) AS position, member_id, total
FROM t ORDER BY total DESC, member_id LIMIT 100
"""


def brand_item_revenue(lines: DataFrame) -> DataFrame:
    """Revenue (sum of price * quantity) per (brand, item) over complete lines.

    Summed as exact decimals, so equal revenues tie exactly whatever the
    summation order across tasks.
    """
    complete = lines.where(
        F.col("brand").isNotNull() & F.col("item_id").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull()
    )
    amount = F.col("price").cast("decimal(25,12)") * F.col("quantity").cast("decimal(12,0)")
    return complete.groupBy("brand", "item_id").agg(F.sum(amount).cast("double").alias("revenue"))


def top_brand_items(lines: DataFrame, k: int = 2) -> DataFrame:
    """Items whose revenue is among the ``k`` highest distinct revenues of their brand."""
    ranked = top_k_per_group(brand_item_revenue(lines), ["brand"], [F.col("revenue").desc()], k, "rank")
    return ranked.select("brand", "item_id", "revenue", F.col("rank").cast("int"))


_SQL_REVENUE = """
SELECT brand, item_id, CAST(sum(CAST(price AS DECIMAL(20,6)) * quantity) AS DOUBLE) AS revenue
FROM order_lines
WHERE brand IS NOT NULL AND item_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
GROUP BY brand, item_id
"""

TOP_BRAND_ITEMS_SQL = f"""
WITH r AS ({_SQL_REVENUE}),
k AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY brand ORDER BY revenue DESC) AS INTEGER) AS rank FROM r)
SELECT brand, item_id, revenue, rank FROM k WHERE rank <= 2
"""


def item_gap_to_brand_max(lines: DataFrame) -> DataFrame:
    """Each item's revenue and its shortfall against the brand's best item."""
    return gap_to_max(brand_item_revenue(lines), ["brand"], "revenue", "gap")


ITEM_GAP_TO_BRAND_MAX_SQL = f"""
WITH r AS ({_SQL_REVENUE})
SELECT brand, item_id, revenue, max(revenue) OVER (PARTITION BY brand) - revenue AS gap FROM r
"""


# -- totals and statistics ---------------------------------------------------------------


def order_totals(orders: DataFrame) -> DataFrame:
    """One pass over all orders: sums, extremes, row and priced counts."""
    return orders.agg(
        F.sum("price").alias("price_sum"),
        F.sum("qty").cast("bigint").alias("qty_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("orders"),
        F.count("price").alias("priced"),
    )


ORDER_TOTALS_SQL = """
SELECT sum(price) AS price_sum, CAST(sum(qty) AS BIGINT) AS qty_sum, min(price) AS min_price,
       max(price) AS max_price, count(*) AS orders, count(price) AS priced
FROM shop_orders
"""


def brand_price_stats(lines: DataFrame) -> DataFrame:
    """Per brand: highest and average price, summed quantity and line count."""
    return lines.groupBy("brand").agg(
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.sum("quantity").cast("bigint").alias("qty_sum"),
        F.count(F.lit(1)).alias("lines"),
    )


BRAND_PRICE_STATS_SQL = """
SELECT brand, max(price) AS max_price, avg(price) AS avg_price, CAST(sum(quantity) AS BIGINT) AS qty_sum,
       count(*) AS lines
FROM order_lines GROUP BY brand
"""


def orders_per_member_code(orders: DataFrame) -> DataFrame:
    """Rows and priced rows per (member, merchant code)."""
    return orders.groupBy("member_id", "m_code").agg(
        F.count(F.lit(1)).alias("orders"), F.count("price").alias("priced")
    )


ORDERS_PER_MEMBER_CODE_SQL = """
SELECT member_id, m_code, count(*) AS orders, count(price) AS priced FROM shop_orders GROUP BY member_id, m_code
"""


def member_price_share(orders: DataFrame, price: float = 120.0) -> DataFrame:
    """Share of each member's rows whose price equals ``price`` exactly."""
    return orders.groupBy("member_id").agg(A.conditional_ratio(F.col("price") == F.lit(price)).alias("share"))


MEMBER_PRICE_SHARE_SQL = """
SELECT member_id, CAST(count(*) FILTER (WHERE price = 120.0) AS DOUBLE) / count(*) AS share
FROM shop_orders GROUP BY member_id
"""


def member_positive_flag(orders: DataFrame) -> DataFrame:
    """Per member, price and quantity sums and a flag for both being positive."""
    sums = orders.groupBy("member_id").agg(
        F.sum("price").alias("price_sum"), F.sum("qty").cast("bigint").alias("qty_sum")
    )
    return sums.withColumn("flag", A.both_positive_flag(F.col("price_sum"), F.col("qty_sum")))


MEMBER_POSITIVE_FLAG_SQL = """
SELECT member_id, sum(price) AS price_sum, CAST(sum(qty) AS BIGINT) AS qty_sum,
       CASE WHEN sum(price) > 0 AND sum(qty) > 0 THEN 1 ELSE 0 END AS flag
FROM shop_orders GROUP BY member_id
"""


def sum_with_null_groups(lines: DataFrame) -> DataFrame:
    """Per brand quantity sums: NULL when no quantity is known, and with NULL read as 0."""
    return lines.groupBy("brand").agg(
        F.sum("quantity").cast("bigint").alias("qty_sum"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("qty_sum_filled"),
    )


SUM_WITH_NULL_GROUPS_SQL = """
SELECT brand, CAST(sum(quantity) AS BIGINT) AS qty_sum, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS qty_sum_filled
FROM order_lines GROUP BY brand
"""


def member_spend_dispersion(orders: DataFrame) -> DataFrame:
    """Per member mean price with sample and population deviation and variance."""
    return orders.groupBy("member_id").agg(F.avg("price").alias("mean_price"), *A.dispersion("price"))


MEMBER_SPEND_DISPERSION_SQL = """
SELECT member_id, avg(price) AS mean_price, stddev_samp(price) AS stddev_samp, stddev_pop(price) AS stddev_pop,
       var_samp(price) AS var_samp, var_pop(price) AS var_pop
FROM shop_orders GROUP BY member_id
"""


def member_price_geomean(orders: DataFrame) -> DataFrame:
    """Per member geometric mean of the order prices (see :func:`geometric_mean`)."""
    return orders.groupBy("member_id").agg(A.geometric_mean("price").alias("gm"))


MEMBER_PRICE_GEOMEAN_SQL = """
SELECT member_id,
       CASE WHEN count(price) = 0 THEN NULL
            WHEN count(*) FILTER (WHERE price = 0) > 0 THEN 0.0
            WHEN count(*) FILTER (WHERE price < 0) % 2 = 1 THEN 'NaN'::DOUBLE
            ELSE exp(avg(ln(abs(price))) FILTER (WHERE price <> 0)) END AS gm
FROM shop_orders GROUP BY member_id
"""


# -- calendar reports ---------------------------------------------------------------------


def daily_volume_spine(spark: SparkSession, orders: DataFrame, start: str = "2026-02-25", end: str = "2026-05-05", channel: str = "app") -> DataFrame:
    """Full outer join of a calendar of days with one channel's daily order volume."""
    n_days = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    spine = spark.range(n_days).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("spine_day"))
    picked = orders.where(F.lower(F.trim("channel")) == channel).withColumn("vol_day", day_of("order_time"))
    volume = picked.where(F.col("vol_day").isNotNull()).groupBy("vol_day").agg(F.sum("price").alias("volume"))
    return spine.join(volume, F.col("spine_day") == F.col("vol_day"), "full").select("spine_day", "vol_day", "volume")


DAILY_VOLUME_SPINE_SQL = f"""
WITH spine AS (SELECT CAST(d AS DATE) AS spine_day FROM range(DATE '2026-02-25', DATE '2026-05-06', INTERVAL 1 DAY) t(d)),
v AS (SELECT CAST({_SQL_ORDER_TS} AS DATE) AS vol_day, price FROM shop_orders WHERE lower(trim(channel)) = 'app'),
vol AS (SELECT vol_day, sum(price) AS volume FROM v WHERE vol_day IS NOT NULL GROUP BY vol_day)
SELECT spine_day, vol_day, volume FROM spine FULL OUTER JOIN vol ON spine_day = vol_day
"""


def date_gaps(orders: DataFrame) -> DataFrame:
    """Largest and smallest day gap between consecutive orders over all members.

    Orders are first counted per date, so the window that finds consecutive
    dates runs over one row per calendar day, not over the orders.  A date
    with several orders contributes gaps of 0.
    """
    per_day = orders.select(day_of("order_time").alias("d")).where(F.col("d").isNotNull()).groupBy("d").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.orderBy("d")
    gaps = per_day.select(
        day_diff(F.col("d"), F.lag("d").over(w)).alias("gap"),
        F.when(F.col("n") > 1, F.lit(0)).alias("repeat_gap"),
    )
    return gaps.agg(
        F.greatest(F.max("gap"), F.max("repeat_gap")).cast("int").alias("max_gap"),
        F.least(F.min("gap"), F.min("repeat_gap")).cast("int").alias("min_gap"),
    )


DATE_GAPS_SQL = f"""
WITH d AS (SELECT CAST({_SQL_ORDER_TS} AS DATE) AS d FROM shop_orders),
g AS (SELECT d - lag(d) OVER (ORDER BY d) AS gap, row_number() OVER (ORDER BY d) AS rn FROM d WHERE d IS NOT NULL)
SELECT CAST(max(gap) AS INTEGER) AS max_gap, CAST(min(gap) AS INTEGER) AS min_gap FROM g WHERE rn > 1
"""


def active_days(orders: DataFrame) -> DataFrame:
    """Distinct calendar days with an order per member, as a DOUBLE score."""
    return orders.groupBy(F.col("member_id").alias("member")).agg(
        F.count_distinct(day_of("order_time")).cast("double").alias("score")
    )


ACTIVE_DAYS_SQL = f"""
SELECT member_id AS member, CAST(count(DISTINCT CAST({_SQL_ORDER_TS} AS DATE)) AS DOUBLE) AS score
FROM shop_orders GROUP BY member_id
"""


# -- jobs over a data set folder ----------------------------------------------------------


def member_item_lists_job(spark: SparkSession, root: str) -> DataFrame:
    """Per member, item ids bought (duplicates kept) by item_time, then item_id.

    Reads the tables of the data set folder ``root``; see :func:`member_item_lists`.
    """
    return member_item_lists(_orders(spark, root), _lines(spark, root))


def member_order_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Per member, every order as a (order_time, order_id, price) struct, sorted.

    Reads the tables of the data set folder ``root``; see :func:`member_order_history`.
    """
    return member_order_history(_orders(spark, root))


def order_aligned_lists_job(spark: SparkSession, root: str) -> DataFrame:
    """Per order, item, price and quantity lists whose positions are the same line.

    Reads the tables of the data set folder ``root``; see :func:`order_aligned_lists`.
    """
    return order_aligned_lists(_lines(spark, root))


def member_item_sets_job(spark: SparkSession, root: str) -> DataFrame:
    """Per member, the sorted set of distinct [order_id, item_id] pairs.

    Reads the tables of the data set folder ``root``; see :func:`member_item_sets`.
    """
    return member_item_sets(_orders(spark, root), _lines(spark, root))


def order_item_string_job(spark: SparkSession, root: str) -> DataFrame:
    """Per order, non-NULL item ids sorted and joined by ','; all NULL gives ''.

    Reads the tables of the data set folder ``root``; see :func:`order_item_string`.
    """
    return order_item_string(_lines(spark, root))


def order_item_prefixed_job(spark: SparkSession, root: str) -> DataFrame:
    """Per order, item ids and brands each written as ``|v1|v2`` (NULL as ``null``).

    Reads the tables of the data set folder ``root``; see :func:`order_item_prefixed`.
    """
    return order_item_prefixed(_lines(spark, root))


def render_order_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Per member, ``[order_id,price]`` texts ordered by id then price, joined by ','.

    Reads the tables of the data set folder ``root``; see :func:`render_order_pairs`.
    """
    return render_order_pairs(_orders(spark, root))


def order_price_lists_job(spark: SparkSession, root: str) -> DataFrame:
    """Per (member, order id), the non-NULL prices recorded, sorted ascending.

    Reads the tables of the data set folder ``root``; see :func:`order_price_lists`.
    """
    return order_price_lists(_orders(spark, root))


def member_order_tuples_job(spark: SparkSession, root: str) -> DataFrame:
    """Per member, [order_id, m_code, price text] arrays ordered by those fields.

    Reads the tables of the data set folder ``root``; see :func:`member_order_tuples`.
    """
    return member_order_tuples(_orders(spark, root))


def shared_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (item, member) pairs of items bought by more than one member.

    Reads the tables of the data set folder ``root``; see :func:`shared_items`.
    """
    return shared_items(_orders(spark, root), _lines(spark, root))


def repeat_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    """Joined rows whose (member, item) occurs more than once, numbered per item by time.

    Reads the tables of the data set folder ``root``; see :func:`repeat_purchases`.
    """
    return repeat_purchases(_orders(spark, root), _lines(spark, root))


def order_item_match_flags_job(spark: SparkSession, root: str) -> DataFrame:
    """Every order row left-joined to its lines, with matched = 1 or 0.

    Reads the tables of the data set folder ``root``; see :func:`order_item_match_flags`.
    """
    return order_item_match_flags(_orders(spark, root), _lines(spark, root))


def inline_lookup_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders per code of a literal lookup table (inner join, broadcast lookup).

    Reads the tables of the data set folder ``root``; see :func:`inline_lookup_join`.
    """
    return inline_lookup_join(spark, _orders(spark, root))


def distinct_member_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """The distinct (member, merchant code) pairs; a NULL code is one value.

    Reads the tables of the data set folder ``root``; see :func:`distinct_member_codes`.
    """
    return distinct_member_codes(_orders(spark, root))


def duplicate_order_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Order ids (NULL and '' each one group) found on more than one row, with counts.

    Reads the tables of the data set folder ``root``; see :func:`duplicate_order_ids`.
    """
    return duplicate_order_ids(_orders(spark, root))


def collapse_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per (order, item): quantities summed, price maxed, lines counted.

    Reads the tables of the data set folder ``root``; see :func:`collapse_order_lines`.
    """
    return collapse_order_lines(_lines(spark, root))


def salt_blank_order_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace NULL or empty ``key`` values by distinct salted keys.

    Reads the tables of the data set folder ``root``; see :func:`salt_blank_keys`.
    """
    return salt_blank_keys(_orders(spark, root), "order_id")


def conform_orders_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Re-type columns to the schema in ``ddl``; values that do not fit become NULL.

    Reads the tables of the data set folder ``root``; see :func:`conform_schema`.
    """
    return conform_schema(_orders(spark, root), ORDERS_DDL)


def attach_random_score_job(spark: SparkSession, root: str) -> DataFrame:
    """Adds ``score``, uniform in [0, scale) from a seeded generator.

    Reads the tables of the data set folder ``root``; see :func:`attach_random_score`.
    """
    return attach_random_score(_orders(spark, root))


def price_square_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Per row: price, price squared and qty + 1, via a per-partition Arrow function.

    Reads the tables of the data set folder ``root``; see :func:`price_square_pairs`.
    """
    return price_square_pairs(_orders(spark, root))


def rank_tiers_job(spark: SparkSession, root: str) -> DataFrame:
    """Rank members by total spend over the whole table and label tiers by rank share.

    Reads the tables of the data set folder ``root``; see :func:`rank_tiers`.
    """
    return rank_tiers(_orders(spark, root))


def top_spenders_job(spark: SparkSession, root: str) -> DataFrame:
    """The ``n`` members with the highest total, by total desc then member id.

    Reads the tables of the data set folder ``root``; see :func:`top_spenders`.
    """
    return top_spenders(_orders(spark, root))


def top_brand_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Items whose revenue is among the ``k`` highest distinct revenues of their brand.

    Reads the tables of the data set folder ``root``; see :func:`top_brand_items`.
    """
    return top_brand_items(_lines(spark, root))


def item_gap_to_brand_max_job(spark: SparkSession, root: str) -> DataFrame:
    """Each item's revenue and its shortfall against the brand's best item.

    Reads the tables of the data set folder ``root``; see :func:`item_gap_to_brand_max`.
    """
    return item_gap_to_brand_max(_lines(spark, root))


def order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """One pass over all orders: sums, extremes, row and priced counts.

    Reads the tables of the data set folder ``root``; see :func:`order_totals`.
    """
    return order_totals(_orders(spark, root))


def brand_price_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: highest and average price, summed quantity and line count.

    Reads the tables of the data set folder ``root``; see :func:`brand_price_stats`.
    """
    return brand_price_stats(_lines(spark, root))


def orders_per_member_code_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows and priced rows per (member, merchant code).

    Reads the tables of the data set folder ``root``; see :func:`orders_per_member_code`.
    """
    return orders_per_member_code(_orders(spark, root))


def member_price_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of each member's rows whose price equals ``price`` exactly.

    Reads the tables of the data set folder ``root``; see :func:`member_price_share`.
    """
    return member_price_share(_orders(spark, root))


def member_positive_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """Per member, price and quantity sums and a flag for both being positive.

    Reads the tables of the data set folder ``root``; see :func:`member_positive_flag`.
    """
    return member_positive_flag(_orders(spark, root))


def sum_with_null_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Per brand quantity sums: NULL when no quantity is known, and with NULL read as 0.

    Reads the tables of the data set folder ``root``; see :func:`sum_with_null_groups`.
    """
    return sum_with_null_groups(_lines(spark, root))


def member_spend_dispersion_job(spark: SparkSession, root: str) -> DataFrame:
    """Per member mean price with sample and population deviation and variance.

    Reads the tables of the data set folder ``root``; see :func:`member_spend_dispersion`.
    """
    return member_spend_dispersion(_orders(spark, root))


def member_price_geomean_job(spark: SparkSession, root: str) -> DataFrame:
    """Per member geometric mean of the order prices (see :func:`geometric_mean`).

    Reads the tables of the data set folder ``root``; see :func:`member_price_geomean`.
    """
    return member_price_geomean(_orders(spark, root))


def daily_volume_spine_job(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join of a calendar of days with one channel's daily order volume.

    Reads the tables of the data set folder ``root``; see :func:`daily_volume_spine`.
    """
    return daily_volume_spine(spark, _orders(spark, root))


def date_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Largest and smallest day gap between consecutive orders over all members.

    Reads the tables of the data set folder ``root``; see :func:`date_gaps`.
    """
    return date_gaps(_orders(spark, root))


def active_days_to_sorted_set_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish each member's active-day count as its score in a sorted set; read the set back."""
    sets = FileSortedSets(spark, scratch_path(spark, "sorted-sets"))
    sets.publish(active_days(_orders(spark, root)), "member_active_days")
    return sets.read("member_active_days")


def read_member_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish per-member scores under three keys, then read the sets matching ``member_*``.

    The order counts go to a key outside the pattern and are not returned.
    """
    sets = FileSortedSets(spark, scratch_path(spark, "sorted-sets"))
    orders = _orders(spark, root)
    sets.publish(active_days(orders), "member_active_days")
    spend = member_totals(orders, "score").select(F.col("member_id").alias("member"), "score")
    sets.publish(spend, "member_spend")
    counts = orders.groupBy(F.col("member_id").alias("member")).agg(F.count(F.lit(1)).cast("double").alias("score"))
    sets.publish(counts, "order_counts")
    return sets.read("member_*")
