"""Login analytics: geolocation by address block and the reports built on it.

Raw login lines (``logtime``, ``account_id``, ``ip`` as text) are placed in
every address block that strictly contains their address, then counted per
province and day, ranked, and stored in a day-partitioned table.

Scale notes.  ``ip_blocks`` is a lookup list (about 20,000 rows at full
scale); the exploded blocks are broadcast after their size is measured, so
the login side is joined in place and never shuffled for the join.  All
reports aggregate partially before their first shuffle, which collapses the
hot account (a tenth of all rows) inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import epoch_seconds
from quarry.functions.parsing import MAX_IPV4, digits_to_long, ipv4_text, parse_ipv4, strict_timestamp
from quarry.operators.bitmaps import count_keys, key_bitmaps
from quarry.operators.dataflow import partition_profile, with_row_id
from quarry.operators.graph import linked_groups
from quarry.operators.ranges import coverage_gaps, range_join
from quarry.session import scratch_path
from quarry.sources import catalog
from quarry.sources.files import path_exists
from quarry.sources.tables import read_ip_blocks, read_login_log

LOGIN_TABLE_DDL = "logtime STRING, account_id BIGINT, province STRING, log_date STRING"


def timed_logins(logins: DataFrame) -> DataFrame:
    """Login rows with a strict ``yyyy-MM-dd HH:mm:ss`` time.

    Adds ``ip_num`` (the address as a number, NULL if it can't be parsed) and
    replaces ``account_id`` by its trimmed digits as BIGINT (NULL when not
    numeric; the row stays).  Rows without a time or an address are left out by
    the scan itself.
    """
    present = logins.where(F.col("logtime").isNotNull() & F.col("ip").isNotNull())
    return present.where(strict_timestamp("logtime").isNotNull()).select(
        "logtime", digits_to_long("account_id").alias("account_id"), parse_ipv4("ip").alias("ip_num")
    )


def valid_logins(logins: DataFrame) -> DataFrame:
    """The rows of :func:`timed_logins` whose address could be parsed."""
    return timed_logins(logins).where(F.col("ip_num").isNotNull())


def parsed_blocks(blocks: DataFrame) -> DataFrame:
    """Address blocks with numeric bounds; unparsable bounds become NULL."""
    return blocks.select(
        parse_ipv4("ip_start").alias("block_lo"),
        parse_ipv4("ip_end").alias("block_hi"),
        "country",
        "province",
    )


def geolocate_logins(logins: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per (valid login row, block strictly containing its address).

    Columns: logtime (input text), account_id BIGINT, country, province.
    """
    # A row without a number is in no block; a filter on it would parse every address twice.
    joined = range_join(timed_logins(logins), parsed_blocks(blocks), "ip_num", "block_lo", "block_hi", closed="neither")
    return joined.select("logtime", "account_id", "country", "province")


def ip_coverage_gaps(logins: DataFrame, blocks: DataFrame) -> DataFrame:
    """Address ranges that no block holds, with the valid logins that can't be located because of each.

    Columns: first_ip, last_ip (dotted quads), logins, accounts (distinct,
    only numeric ones).  Gaps without logins are left out.  A block holds the
    addresses between its bounds, so a bound may lie in a gap.
    """
    held = parsed_blocks(blocks).select((F.col("block_lo") + 1).alias("first"), (F.col("block_hi") - 1).alias("last"))
    gaps = coverage_gaps(held, "first", "last", 0, MAX_IPV4).toDF("gap_first", "gap_last")
    lost = range_join(timed_logins(logins), gaps, "ip_num", "gap_first", "gap_last", closed="both")
    per_account = lost.groupBy("gap_first", "gap_last", "account_id").agg(F.count(F.lit(1)).alias("n"))
    return per_account.groupBy("gap_first", "gap_last").agg(F.sum("n").alias("logins"), F.count("account_id").alias("accounts")).select(
        ipv4_text(F.col("gap_first")).alias("first_ip"), ipv4_text(F.col("gap_last")).alias("last_ip"), "logins", "accounts"
    )


def linked_accounts(logins: DataFrame) -> DataFrame:
    """Accounts that belong together: (account_id, group_id, accounts).

    Two accounts are linked if both log in from one address on one day, and
    links chain.  All accounts of an address and day are linked with the
    smallest of them, which joins the same groups as all pairs would.
    """
    known = valid_logins(logins).where(F.col("account_id").isNotNull())
    seen = known.select("account_id", "ip_num", F.substring("logtime", 1, 10).alias("day")).distinct()
    least = seen.groupBy(F.col("ip_num").alias("ip"), F.col("day").alias("on")).agg(F.min("account_id").alias("least"), F.count(F.lit(1)).alias("n"))
    same = (F.col("ip_num") == F.col("ip")) & (F.col("day") == F.col("on"))
    groups = linked_groups(seen.join(least.where("n > 1").hint("merge"), same).select("account_id", "least"))
    sizes = groups.groupBy(F.col("group").alias("of")).agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes.hint("merge"), F.col("group") == F.col("of")).select(F.col("node").alias("account_id"), F.col("group").alias("group_id"), "accounts")


def daily_unique_accounts(located: DataFrame) -> DataFrame:
    """Distinct accounts per (pt, province); pt is the first 10 characters of logtime.

    Deduplicate, then count, so a NULL account counts as one account (a plain
    distinct count would skip it).  Both steps aggregate partially before
    shuffling.
    """
    return (
        located.select(F.substring("logtime", 1, 10).alias("pt"), "province", "account_id")
        .distinct()
        .groupBy("pt", "province")
        .agg(F.count(F.lit(1)).alias("cnt_login"))
    )


def approx_daily_unique_accounts(located: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct accounts per (pt, province), from HyperLogLog sketches.

    Each group keeps an Apache DataSketches HLL sketch with ``2**lg_k``
    buckets (relative standard error about 0.8% at the default 14, so the
    allowed 5% error lies beyond six standard errors).  Sketches start in a
    compact exact mode for small groups and never exceed a few kilobytes,
    and they merge across tasks, so a group of any size is reduced before
    the shuffle.  The sketches are also mergeable later (``hll_union_agg``),
    which allows daily sketches to be stored and rolled up.  NULL accounts
    are not counted; a group with only NULL accounts reports 1, never less.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_k))
    return located.groupBy(F.substring("logtime", 1, 10).alias("pt"), "province").agg(
        F.greatest(estimate, F.lit(1)).cast("bigint").alias("cnt_login")
    )


def daily_account_bitmaps(located: DataFrame) -> DataFrame:
    """The accounts of each (pt, province) as bitmaps, to be stored by day and added up later."""
    return key_bitmaps(located, [F.substring("logtime", 1, 10).alias("pt"), "province"], "account_id")


def monthly_unique_accounts(days: DataFrame) -> DataFrame:
    """Distinct accounts per (month, province), added up from the days' stored bitmaps.

    An account seen on several days of a month counts once, a NULL account
    counts as one.
    """
    return count_keys(days, [F.substring("pt", 1, 7).alias("month"), "province"], "accounts")


def first_logins_wide(located: DataFrame, n: int = 3) -> DataFrame:
    """Per province the ``n`` earliest distinct (account, logtime) pairs, as one wide row.

    Pairs are ordered by logtime, then account_id with NULL last.  A dense
    rank over that order equals the position among distinct pairs, and the
    ``rank <= n`` filter runs as a window group limit on both sides of the
    shuffle, so each task forwards only a handful of rows per province.
    """
    w = Window.partitionBy("province").orderBy(F.col("logtime").asc(), F.col("account_id").asc_nulls_last())
    top = (
        located.select("province", "account_id", "logtime")
        .withColumn("slot", F.dense_rank().over(w))
        .where(F.col("slot") <= n)
        .distinct()
    )
    aggs = []
    for i in range(1, n + 1):
        hit = F.col("slot") == i
        aggs.append(F.max(F.when(hit, F.col("account_id"))).alias(f"account_id_{i}"))
        aggs.append(F.max(F.when(hit, F.col("logtime"))).alias(f"login_time_{i}"))
    return top.groupBy("province").agg(*aggs)


def province_daily_trend(daily: DataFrame) -> DataFrame:
    """Daily counts with the previous (0 for the first) and next reported day's count."""
    w = Window.partitionBy("province").orderBy("pt")
    return daily.select(
        "pt",
        "province",
        "cnt_login",
        F.lag("cnt_login", 1, 0).over(w).alias("prev_cnt"),
        F.lead("cnt_login", 1).over(w).alias("next_cnt"),
    )


def province_top_accounts(located: DataFrame, k: int = 3) -> DataFrame:
    """Accounts with the top ``k`` login counts per province, ties kept (dense rank)."""
    counts = (
        located.where(F.col("account_id").isNotNull())
        .groupBy("province", "account_id")
        .agg(F.count(F.lit(1)).alias("logins"))
    )
    w = Window.partitionBy("province").orderBy(F.col("logins").desc())
    return counts.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= k)


def login_time_dispersion(logins: DataFrame) -> DataFrame:
    """Sample and population deviation and variance of login epoch seconds per account.

    Only rows with a strict logtime and a numeric account count; the address
    is not used.
    """
    ts = strict_timestamp("logtime")
    acct = digits_to_long("account_id")
    x = epoch_seconds(ts).cast("double")
    parsed = logins.where(F.col("logtime").isNotNull() & F.col("account_id").isNotNull()).select(acct.alias("account_id"), x.alias("x"))
    return (
        parsed.where(F.col("account_id").isNotNull() & F.col("x").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("logins"),
            F.stddev_samp("x").alias("stddev_samp"),
            F.stddev_pop("x").alias("stddev_pop"),
            F.var_samp("x").alias("var_samp"),
            F.var_pop("x").alias("var_pop"),
        )
    )


def login_rejection_reason(logins: DataFrame) -> DataFrame:
    """Adds ``reason``: ``bad_logtime``, else ``bad_ip``, else NULL for a valid row."""
    return logins.withColumn(
        "reason",
        F.when(strict_timestamp("logtime").isNull(), F.lit("bad_logtime")).when(
            parse_ipv4("ip").isNull(), F.lit("bad_ip")
        ),
    )


def quarantine_logins(logins: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Split raw login rows into ``target/clean`` and ``target/quarantine``.

    One pass over the input: every row is tagged and written once, into the
    ``outcome=clean`` or ``outcome=quarantine`` folder of a single write, so
    each input row lands in exactly one place.  Returns (clean, rejected)
    read back; rejected rows carry the reason.
    """
    spark = logins.sparkSession
    tagged = login_rejection_reason(logins).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    tagged.write.mode("errorifexists").partitionBy("outcome").parquet(target)
    clean_schema = "logtime STRING, account_id STRING, ip STRING"
    rejected_schema = clean_schema + ", reason STRING"

    def read(outcome: str, schema: str) -> DataFrame:
        path = f"{target}/outcome={outcome}"
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(rejected_schema).parquet(path).select(*[c.split()[0] for c in schema.split(", ")])

    return read("clean", clean_schema), read("quarantine", rejected_schema)


def assign_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Prepend a unique, non-negative 64-bit id (not consecutive) to every row."""
    return with_row_id(df, name)


def login_table_rows(located: DataFrame) -> DataFrame:
    """Rows of the day-partitioned login table."""
    return located.select(
        "logtime", "account_id", "province", F.substring("logtime", 1, 10).alias("log_date")
    )


def load_login_partitions(spark: SparkSession, located: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Create the day-partitioned table if needed and replace the days present in ``located``.

    Partitions of other days keep their files; loading the same rows again
    leaves the same content.  Returns the table.
    """
    catalog.create_partitioned_table(spark, table, LOGIN_TABLE_DDL, ["log_date"], location)
    # Rebalance by day: each day's rows go to few writer tasks (few files per
    # partition), while the adaptive planner splits a day that is too large.
    rows = login_table_rows(located).hint("rebalance", "log_date")
    catalog.overwrite_partitions(spark, rows, table)
    return spark.table(table)


def reload_login_day(spark: SparkSession, logins: DataFrame, blocks: DataFrame, table: str, day: str) -> DataFrame:
    """Recompute one day's geolocated rows and overwrite only that day's partition.

    The day filter is a prefix test on the raw logtime text, which Parquet
    scans evaluate as a pushed ``StartsWith`` filter.
    """
    todays = logins.where(F.col("logtime").startswith(day))
    rows = login_table_rows(geolocate_logins(todays, blocks)).where(F.col("log_date") == day)
    catalog.overwrite_one_partition(spark, rows, table, {"log_date": day})
    return spark.table(table).where(F.col("log_date") == day)


# Jobs over a data set folder -------------------------------------------------


def _located(spark: SparkSession, root: str) -> DataFrame:
    return geolocate_logins(read_login_log(spark, root), read_ip_blocks(spark, root))


def geolocate_logins_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per (valid login row, block strictly containing its address).

    Reads the tables of the data set folder ``root``; see :func:`geolocate_logins`.
    """
    return _located(spark, root)


def daily_unique_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts per (pt, province); pt is the first 10 characters of logtime.

    Reads the tables of the data set folder ``root``; see :func:`daily_unique_accounts`.
    """
    return daily_unique_accounts(_located(spark, root))


def approx_daily_unique_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per (pt, province), from HyperLogLog sketches.

    Reads the tables of the data set folder ``root``; see :func:`approx_daily_unique_accounts`.
    """
    return approx_daily_unique_accounts(_located(spark, root))


def monthly_unique_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts per province and month, from bitmaps stored for each day.

    The logins are read once, to store the days; see :func:`monthly_unique_accounts`.
    """
    folder = scratch_path(spark, "account-bitmaps")
    daily_account_bitmaps(_located(spark, root)).write.parquet(folder)
    return monthly_unique_accounts(spark.read.parquet(folder))


def ip_coverage_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Address ranges outside all blocks and the logins from them; see :func:`ip_coverage_gaps`."""
    return ip_coverage_gaps(read_login_log(spark, root), read_ip_blocks(spark, root))


def linked_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that log in from the same addresses on the same days; see :func:`linked_accounts`."""
    return linked_accounts(read_login_log(spark, root))


def first_logins_wide_job(spark: SparkSession, root: str) -> DataFrame:
    """Per province the ``n`` earliest distinct (account, logtime) pairs, as one wide row.

    Reads the tables of the data set folder ``root``; see :func:`first_logins_wide`.
    """
    return first_logins_wide(_located(spark, root))


def province_daily_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts with the previous (0 for the first) and next reported day's count.

    Reads the tables of the data set folder ``root``; see :func:`province_daily_trend`.
    """
    return province_daily_trend(daily_unique_accounts(_located(spark, root)))


def province_top_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with the top ``k`` login counts per province, ties kept (dense rank).

    Reads the tables of the data set folder ``root``; see :func:`province_top_accounts`.
    """
    return province_top_accounts(_located(spark, root))


def login_time_dispersion_job(spark: SparkSession, root: str) -> DataFrame:
    """Sample and population deviation and variance of login epoch seconds per account.

    Reads the tables of the data set folder ``root``; see :func:`login_time_dispersion`.
    """
    return login_time_dispersion(read_login_log(spark, root))


def quarantine_malformed_logins_job(spark: SparkSession, root: str) -> DataFrame:
    """Split raw login rows into ``target/clean`` and ``target/quarantine``.

    Reads the tables of the data set folder ``root``; see :func:`quarantine_logins`.
    """
    _, rejected = quarantine_logins(read_login_log(spark, root), scratch_path(spark, "login-quarantine"))
    return rejected


def login_partition_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per task that reads the login lines, to see whether a CPU-heavy parse would be balanced.

    The counts add up to the rows of the table.
    """
    return partition_profile(read_login_log(spark, root))


def assign_row_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Prepend a unique, non-negative 64-bit id (not consecutive) to every row.

    Reads the tables of the data set folder ``root``; see :func:`assign_row_ids`.
    """
    return assign_row_ids(read_login_log(spark, root))


def _fresh_table(spark: SparkSession, prefix: str) -> tuple[str, str]:
    location = scratch_path(spark, prefix)
    name = prefix.replace("-", "_") + "_" + location.rsplit("-", 1)[-1]
    return name, location


def load_login_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Create the day-partitioned table if needed and replace the days present in ``located``.

    Reads the tables of the data set folder ``root``; see :func:`load_login_partitions`.
    """
    table, location = _fresh_table(spark, "login-days")
    return load_login_partitions(spark, _located(spark, root), table, location)


def reload_one_login_day_job(spark: SparkSession, root: str, day: str = "2026-03-15") -> DataFrame:
    """Create the day-partitioned table if needed and replace the days present in ``located``.

    Reads the tables of the data set folder ``root``; see :func:`load_login_partitions`.
    """
    table, location = _fresh_table(spark, "login-days")
    load_login_partitions(spark, _located(spark, root), table, location)
    return reload_login_day(spark, read_login_log(spark, root), read_ip_blocks(spark, root), table, day)


# -- the same reports in SQL -----------------------------------------------------


def _sql_ipv4(x: str) -> str:
    """SQL text of the address parse used by :func:`parse_ipv4`."""
    t = f"trim({x})"

    def part(i: int) -> str:
        return f"TRY_CAST(split_part({t}, '.', {i}) AS BIGINT)"

    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}') "
        f"AND {part(1)} <= 255 AND {part(2)} <= 255 AND {part(3)} <= 255 AND {part(4)} <= 255 "
        f"THEN {part(1)} * 16777216 + {part(2)} * 65536 + {part(3)} * 256 + {part(4)} "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,10}}') AND TRY_CAST({t} AS BIGINT) <= 4294967295 "
        f"THEN TRY_CAST({t} AS BIGINT) END"
    )


_SQL_STRICT_LOGTIME = (
    "regexp_full_match(logtime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(logtime, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
)
_SQL_ACCOUNT = "CASE WHEN regexp_full_match(trim(account_id), '[0-9]+') THEN TRY_CAST(trim(account_id) AS BIGINT) END"

GEOLOCATE_LOGINS_SQL = f"""
WITH l AS (SELECT logtime, {_SQL_ACCOUNT} AS account_id, {_sql_ipv4('ip')} AS ip_num
           FROM login_log WHERE {_SQL_STRICT_LOGTIME}),
b AS (SELECT {_sql_ipv4('ip_start')} AS lo, {_sql_ipv4('ip_end')} AS hi, country, province FROM ip_blocks)
SELECT l.logtime, l.account_id, b.country, b.province
FROM l JOIN b ON l.ip_num > b.lo AND l.ip_num < b.hi
"""

DAILY_UNIQUE_ACCOUNTS_SQL = f"""
WITH g AS ({GEOLOCATE_LOGINS_SQL})
SELECT pt, province, count(*) AS cnt_login
FROM (SELECT DISTINCT substr(logtime, 1, 10) AS pt, province, account_id FROM g) x
GROUP BY pt, province
"""

FIRST_LOGINS_WIDE_SQL = f"""
WITH g AS ({GEOLOCATE_LOGINS_SQL}),
d AS (SELECT DISTINCT province, account_id, logtime FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY logtime, account_id NULLS LAST) AS slot FROM d)
SELECT province,
       max(account_id) FILTER (WHERE slot = 1) AS account_id_1, max(logtime) FILTER (WHERE slot = 1) AS login_time_1,
       max(account_id) FILTER (WHERE slot = 2) AS account_id_2, max(logtime) FILTER (WHERE slot = 2) AS login_time_2,
       max(account_id) FILTER (WHERE slot = 3) AS account_id_3, max(logtime) FILTER (WHERE slot = 3) AS login_time_3
FROM r GROUP BY province
"""

PROVINCE_DAILY_TREND_SQL = f"""
WITH d AS ({DAILY_UNIQUE_ACCOUNTS_SQL})
SELECT pt, province, cnt_login,
       coalesce(lag(cnt_login) OVER (PARTITION BY province ORDER BY pt), 0) AS prev_cnt,
       lead(cnt_login) OVER (PARTITION BY province ORDER BY pt) AS next_cnt
FROM d
"""

PROVINCE_TOP_ACCOUNTS_SQL = f"""
WITH g AS ({GEOLOCATE_LOGINS_SQL}),
c AS (SELECT province, account_id, count(*) AS logins FROM g WHERE account_id IS NOT NULL GROUP BY province, account_id),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY province ORDER BY logins DESC) AS INTEGER) AS rank FROM c)
SELECT province, account_id, logins, rank FROM r WHERE rank <= 3
"""

LOGIN_TIME_DISPERSION_SQL = f"""
WITH x AS (SELECT {_SQL_ACCOUNT} AS account_id,
                  CAST(epoch(CAST(try_strptime(logtime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) AS DOUBLE) AS x
           FROM login_log WHERE {_SQL_STRICT_LOGTIME})
SELECT account_id, count(*) AS logins, stddev_samp(x) AS stddev_samp, stddev_pop(x) AS stddev_pop,
       var_samp(x) AS var_samp, var_pop(x) AS var_pop
FROM x WHERE account_id IS NOT NULL GROUP BY account_id
"""

QUARANTINE_MALFORMED_LOGINS_SQL = f"""
SELECT logtime, account_id, ip,
       CASE WHEN logtime IS NULL OR NOT ({_SQL_STRICT_LOGTIME}) THEN 'bad_logtime' ELSE 'bad_ip' END AS reason
FROM login_log
WHERE logtime IS NULL OR NOT ({_SQL_STRICT_LOGTIME}) OR ({_sql_ipv4('ip')}) IS NULL
"""

LOAD_LOGIN_PARTITIONS_SQL = f"""
WITH g AS ({GEOLOCATE_LOGINS_SQL})
SELECT logtime, account_id, province, substr(logtime, 1, 10) AS log_date FROM g
"""

RELOAD_ONE_LOGIN_DAY_SQL = f"""
WITH g AS ({GEOLOCATE_LOGINS_SQL})
SELECT logtime, account_id, province, substr(logtime, 1, 10) AS log_date FROM g
WHERE substr(logtime, 1, 10) = '2026-03-15'
"""


MONTHLY_UNIQUE_ACCOUNTS_SQL = f"""
WITH located AS ({GEOLOCATE_LOGINS_SQL})
SELECT left(logtime, 7) AS month, province,
       count(DISTINCT account_id) + max(CASE WHEN account_id IS NULL THEN 1 ELSE 0 END) AS accounts
FROM located GROUP BY 1, 2
"""


def _sql_quad(x: str) -> str:
    return f"concat_ws('.', {x} // 16777216, {x} // 65536 % 256, {x} // 256 % 256, {x} % 256)"


IP_COVERAGE_GAPS_SQL = f"""
WITH b AS (SELECT {_sql_ipv4('ip_start')} + 1 AS a, {_sql_ipv4('ip_end')} - 1 AS z FROM ip_blocks),
c AS (SELECT a, z FROM b WHERE a <= z UNION ALL SELECT 4294967296, 4294967296),
g AS (SELECT coalesce(max(z) OVER (ORDER BY a, z ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) + 1 AS first, a - 1 AS last FROM c),
l AS (SELECT {_SQL_ACCOUNT} AS account_id, {_sql_ipv4('ip')} AS ip_num FROM login_log WHERE {_SQL_STRICT_LOGTIME})
SELECT {_sql_quad('first')} AS first_ip, {_sql_quad('last')} AS last_ip, count(*) AS logins, count(DISTINCT account_id) AS accounts
FROM g JOIN l ON ip_num BETWEEN first AND last WHERE first <= last GROUP BY first, last
"""

LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE s AS (
  SELECT DISTINCT {_SQL_ACCOUNT} AS account_id, {_sql_ipv4('ip')} AS ip_num, left(logtime, 10) AS day
  FROM login_log WHERE {_SQL_STRICT_LOGTIME} AND {_SQL_ACCOUNT} IS NOT NULL AND {_sql_ipv4('ip')} IS NOT NULL),
e AS (SELECT DISTINCT a.account_id AS a, b.account_id AS b FROM s a JOIN s b USING (ip_num, day) WHERE a.account_id <> b.account_id),
r(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
g AS (SELECT a AS account_id, least(a, min(b)) AS group_id FROM r GROUP BY a)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS accounts FROM g
"""
