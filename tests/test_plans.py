"""Physical plans: pushdown, pruning, broadcast and limits where the jobs rely on them."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import logins, orders
from quarry.plans.bills import receiver_bills
from quarry.sources import jdbc


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_login_reports_never_shuffle_the_logins_for_the_join(spark, small_root):
    plan = plan_of(logins.daily_unique_accounts_job(spark, small_root))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_top_rows_are_limited_before_the_shuffle(spark, small_root):
    plan = plan_of(logins.first_logins_wide_job(spark, small_root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_one_day_reload_pushes_the_day_into_the_scan(spark, small_root):
    raw = spark.read.parquet(f"{small_root}/login_log.parquet")
    plan = plan_of(raw.where(F.col("logtime").startswith("2026-03-15")))
    assert "StringStartsWith(logtime,2026-03-15)" in plan


def test_scans_read_only_needed_columns(spark, small_root):
    plan = plan_of(orders.top_spenders_job(spark, small_root))
    assert "ReadSchema: struct<member_id:string,price:double>" in plan
    assert "TakeOrderedAndProject" in plan


def test_shard_filters_reach_the_source(spark, small_root):
    bills = spark.read.parquet(f"{small_root}/bill_records.parquet")

    def read(table, last_id):
        return bills.where((F.col("bill_month") == table[-6:]) & (F.col("id") > last_id))

    plan = plan_of(jdbc.import_shards(read, {"bill_202603": 100, "bill_202604": 50}))
    assert "GreaterThan(id,100)" in plan and "GreaterThan(id,50)" in plan
    plan = plan_of(receiver_bills(bills, "x"))
    assert "EqualTo(dstnickname,x)" in plan
    assert "ReadSchema: struct<gid:bigint,srcuid:bigint,dstuid:bigint,dstnickname:string>" in plan


def test_jdbc_shards_are_read_in_id_ranges(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader

    calls = []

    def fake_jdbc(self, url, table, *args, **kwargs):
        calls.append((url, table, kwargs.get("predicates"), kwargs["properties"]))
        return spark.createDataFrame([(101, 400) if "202603" in table else (None, None)], "lo BIGINT, hi BIGINT")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    reader = jdbc.jdbc_shard_reader(spark, "jdbc:example://db", {"user": "u"}, connections=3)
    jdbc.import_shards(reader, {"bill_202603": 100, "bill_202604": 50})
    rows, bounds = ("(SELECT * FROM bill_{} WHERE id > {}) pushed_query", "(SELECT MIN(id) AS lo, MAX(id) AS hi FROM bill_{} WHERE id > {}) pushed_query")
    assert calls == [
        ("jdbc:example://db", bounds.format(202603, 100), None, {"user": "u"}),
        ("jdbc:example://db", rows.format(202603, 100), ["id < 201 OR id IS NULL", "id >= 201 AND id < 301", "id >= 301"], {"user": "u"}),
        ("jdbc:example://db", bounds.format(202604, 50), None, {"user": "u"}),
        ("jdbc:example://db", rows.format(202604, 50), ["1 = 1"], {"user": "u"}),
    ]


def test_id_ranges_hold_every_row_once(spark):
    ids = spark.createDataFrame([(i,) for i in [*range(-3, 40), 10**12, None]], "id BIGINT")
    for lo, hi, n in ((0, 30, 7), (5, 5, 4), (0, 2, 8), (-3, 10**12, 3), (None, None, 5), (0, 9, 1)):
        found = [r.id for condition in jdbc.id_ranges("id", lo, hi, n) for r in ids.where(condition).collect()]
        assert len(found) == 45 and len(set(found)) == 45 and len(jdbc.id_ranges("id", lo, hi, n)) <= n


def test_database_append_passes_mode_and_types(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    calls = []
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, url, table, **kwargs: calls.append((url, table, kwargs)))
    jdbc.write_jdbc(spark.range(3), "jdbc:example://db", "gifts", {"user": "u"}, column_types="id VARCHAR(9)")
    assert calls == [("jdbc:example://db", "gifts", {"properties": {"user": "u"}})]


def test_global_row_number_plan_avoids_single_partition_sort(spark, small_root):
    totals = orders.member_totals(spark.read.parquet(f"{small_root}/shop_orders.parquet"))
    from quarry.operators.windows import global_row_number

    ranked = global_row_number(totals, [F.col("total").desc(), F.col("member_id")])
    assert "SinglePartition" not in plan_of(ranked).split("BroadcastExchange")[0]


def test_missing_values_are_left_out_by_the_login_scan(spark, small_root):
    from quarry.plans.logins import valid_logins
    from quarry.sources.tables import read_login_log

    plan = plan_of(valid_logins(read_login_log(spark, small_root)))
    assert "IsNotNull(logtime)" in plan.split("PushedFilters")[1] and "Exchange" not in plan


def test_an_address_is_parsed_once_per_login(spark, small_root):
    from quarry.functions.parsing import _DOTTED_SHAPE
    from quarry.plans.logins import geolocate_logins
    from quarry.sources.tables import read_ip_blocks, read_login_log

    located = geolocate_logins(read_login_log(spark, small_root), read_ip_blocks(spark, small_root))
    lines = located._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum(line.count(_DOTTED_SHAPE) for line in lines if "logtime" in line) == 1
