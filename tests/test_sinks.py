"""Sinks and table maintenance: round trips, file counts, partition safety, idempotence."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarry.plans import logins, visits
from quarry.session import session_settings
from quarry.sources import catalog, files
from quarry.sources.keyed import incremental_merge, write_keyed_table
from quarry.sources.sorted_sets import FileSortedSets


def parquet_files(path: Path) -> list[Path]:
    return [p for p in path.rglob("*.parquet")]


def test_single_csv_is_one_file_with_one_header(spark, tmp_path):
    # Made-up rows with a comma, a quote, a newline, padding, an empty string and NULLs.
    rows = [("o1", "a,b", 1.5), ("o2", 'say "hi"', None), ("o3", "two\nlines", 1e7), ("", " pad ", 0.0005), (None, None, 2.0)]
    df = spark.createDataFrame(rows, "id STRING, note STRING, price DOUBLE").repartition(3)
    target = tmp_path / "out" / "orders.csv"
    files.write_single_csv(df, str(target))
    data = [p for p in (tmp_path / "out").iterdir() if not p.name.startswith((".", "_"))]
    assert data == [target]
    text = target.read_text(encoding="utf-8")
    assert text.startswith("id,note,price\n") and text.count("id,note,price") == 1
    back = files.read_csv_text(spark, str(target))
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    assert got == sorted([("o1", "a,b", "1.5"), ("o2", 'say "hi"', None), ("o3", "two\nlines", "10000000.0"),
                          ("", " pad ", "0.0005"), (None, None, "2.0")], key=repr)
    with pytest.raises(ValueError):
        files.write_single_csv(df, str(target))


@pytest.mark.parametrize("note", ["plain, text", 'two\n"lines"\r\n\n'])
def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path, note):
    rows = [(str(i), f"{note}{i}" if i % 3 else None) for i in range(300)]
    target = str(tmp_path / "rows.csv")
    files.write_single_csv(spark.createDataFrame(rows, "id STRING, note STRING").repartition(3), target)
    small = {"spark.sql.files.maxPartitionBytes": "500", "spark.sql.files.openCostInBytes": "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, small):
        back = files.read_csv_text(spark, target)
        tasks = back.select(F.spark_partition_id()).distinct().count()
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert tasks > 1


def test_csv_parts_each_have_a_header(spark, tmp_path):
    df = spark.range(40).selectExpr("CAST(id AS STRING) AS id", "id * 0.5 AS half").repartition(4)
    files.write_csv(df, str(tmp_path / "parts"), sep="|")
    parts = [p for p in (tmp_path / "parts").iterdir() if p.suffix == ".csv"]
    assert len(parts) == 4
    assert all(p.read_text().splitlines()[0] == "id|half" for p in parts)


def test_compaction_keeps_rows_and_sets_file_count(spark, tmp_path):
    src = tmp_path / "src"
    spark.range(1000).selectExpr("id", "CAST(id AS STRING) AS s").repartition(13).write.parquet(str(src))
    out = files.compact_files(spark, str(src), str(tmp_path / "dst"), "parquet", 4)
    assert len(parquet_files(tmp_path / "dst")) == 4
    assert out.count() == 1000 and out.distinct().count() == 1000
    assert len(parquet_files(src)) == 13
    with pytest.raises(ValueError):
        files.compact_files(spark, str(src), str(src), "parquet", 4)


def test_partitioned_visits_one_file_per_partition_per_write(spark, small_root, tmp_path):
    src = spark.read.parquet(f"{small_root}/site_visits.parquet")
    path = str(tmp_path / "visits")
    first = visits.archive_visits(src, path)
    dirs = {p.parent for p in parquet_files(tmp_path / "visits")}
    assert all(len(parquet_files(d)) == 1 for d in dirs)
    n = first.count()
    assert n == src.count()
    second = visits.archive_visits(src, path)
    assert second.count() == 2 * n
    assert all(len(parquet_files(d)) == 2 for d in dirs)


def test_overwrite_partitions_keeps_other_days(spark, small_root, tmp_path):
    table, location = "login_days_test", str(tmp_path / "login_days")
    old = spark.createDataFrame(
        [("2020-01-01 00:00:00", 1, "Old", "2020-01-01")], "logtime STRING, account_id BIGINT, province STRING, log_date STRING"
    )
    catalog.create_partitioned_table(spark, table, logins.LOGIN_TABLE_DDL, ["log_date"], location)
    catalog.overwrite_partitions(spark, old, table)
    located = logins.geolocate_logins_job(spark, small_root)
    first = logins.load_login_partitions(spark, located, table, location)
    n1 = first.count()
    again = logins.load_login_partitions(spark, located, table, location)
    assert again.count() == n1
    assert again.where("log_date = '2020-01-01'").count() == 1
    before = sorted(p.name for p in (tmp_path / "login_days" / "log_date=2026-03-02").iterdir())
    day = logins.reload_login_day(
        spark, spark.read.parquet(f"{small_root}/login_log.parquet"), spark.read.parquet(f"{small_root}/ip_blocks.parquet"),
        table, "2026-03-15",
    )
    assert day.count() == located.where(F.col("logtime").startswith("2026-03-15")).count()
    after = sorted(p.name for p in (tmp_path / "login_days" / "log_date=2026-03-02").iterdir())
    assert before == after
    spark.sql(f"DROP TABLE {table}")


def test_incremental_merge_is_repeatable_and_source_wins_ties(spark):
    base = spark.createDataFrame(
        [(1, "a", "2026-02-01 00:00:00"), (2, "b", "2026-02-01 00:00:00"), (3, "c", "2026-03-05 00:00:00")],
        "empid BIGINT, name STRING, cr_date STRING",
    ).withColumn("cr_date", F.to_timestamp("cr_date"))
    delta = spark.createDataFrame(
        [(1, "a2", "2026-03-02 00:00:00"), (3, "c2", "2026-03-05 00:00:00"), (4, "d", "2026-03-03 00:00:00"),
         (2, "old", "2026-01-01 00:00:00"), (5, "none", None)],
        "empid BIGINT, name STRING, cr_date STRING",
    ).withColumn("cr_date", F.to_timestamp("cr_date"))
    merged = incremental_merge(base, delta, "empid", "cr_date", "2026-03-01 00:00:00")
    got = {r.empid: r.name for r in merged.collect()}
    assert got == {1: "a2", 2: "b", 3: "c2", 4: "d"}
    again = incremental_merge(base.unionByName(delta.limit(0)), delta, "empid", "cr_date", "2026-03-01 00:00:00")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_keyed_table_one_row_per_key_and_partition(spark, tmp_path):
    rows = [("u1", 1, "a/b/c", 1.0), ("u1", 3, "a/b/c", 3.0), ("u1", 2, "x/y/z", 2.0), ("u2", 5, "a/b/c", None),
            ("u2", 5, "a/b/c", None)]
    df = spark.createDataFrame(rows, "uuid STRING, ts BIGINT, partitionpath STRING, fare DOUBLE")
    out = write_keyed_table(df, str(tmp_path / "t"), "uuid", "ts", "partitionpath")
    got = sorted(tuple(r) for r in out.select("uuid", "ts", "partitionpath").collect())
    assert got == [("u1", 2, "x/y/z"), ("u1", 3, "a/b/c"), ("u2", 5, "a/b/c")]


def test_sorted_set_rewrite_replaces_scores(spark, tmp_path):
    sets = FileSortedSets(spark, str(tmp_path / "sets"))
    sets.publish(spark.createDataFrame([("m1", 1.0), ("m2", 2.0)], "member STRING, score DOUBLE"), "k_a")
    sets.publish(spark.createDataFrame([("m2", 5.0), ("m3", 3.0)], "member STRING, score DOUBLE"), "k_a")
    sets.publish(spark.createDataFrame([("z", 9.0)], "member STRING, score DOUBLE"), "other")
    got = sorted(tuple(r) for r in sets.read("k_*").collect())
    assert got == [("m1", 1.0), ("m2", 5.0), ("m3", 3.0)]


def test_inspect_table_lists_columns(spark, small_root):
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW blocks_for_test USING parquet OPTIONS (path '{small_root}/ip_blocks.parquet')")
    got = [tuple(r) for r in catalog.inspect_table(spark, "blocks_for_test").collect()]
    assert got == [("ip_start", "string"), ("ip_end", "string"), ("country", "string"), ("province", "string")]
    with pytest.raises(ValueError):
        catalog.inspect_table(spark, "no_such_table")


def test_sorted_set_keys_are_split_evenly():
    from quarry.sources.sorted_sets import group_keys

    assert group_keys(["b", "a", "c", "d", "e"], 2) == [["a", "b", "c"], ["d", "e"]]
    assert group_keys(["a"], 8) == [["a"]]
    assert group_keys([], 3) == []


def test_redis_reader_registers_and_needs_the_client(spark):
    from quarry.sources.sorted_sets import register_redis_reader

    register_redis_reader(spark)
    df = spark.read.format("redis_sorted_sets").option("pattern", "member_*").load()
    assert df.columns == ["member", "score"]
    import importlib.util

    if importlib.util.find_spec("redis") is None:
        with pytest.raises(Exception, match="redis"):
            df.collect()


def test_keyed_table_write_replaces_earlier_content(spark, tmp_path):
    first = spark.createDataFrame([("u1", 1, "a/b/c"), ("u9", 1, "q/r/s")], "uuid STRING, ts BIGINT, partitionpath STRING")
    second = spark.createDataFrame([("u2", 4, "a/b/c")], "uuid STRING, ts BIGINT, partitionpath STRING")
    path = str(tmp_path / "t")
    write_keyed_table(first, path, "uuid", "ts", "partitionpath")
    out = write_keyed_table(second, path, "uuid", "ts", "partitionpath")
    assert [tuple(r) for r in out.collect()] == [("u2", 4, "a/b/c")]


def test_bucketed_merge_leaves_the_base_where_it_lies(spark, tmp_path):
    import uuid

    from quarry.sources.keyed import merge_bucketed, write_bucketed

    # Made-up staff: ties, an undated base row, unchanged and new keys, a change that is too old.
    rows = [(i, f"old {i}", "2026-03-05 00:00:00" if i % 2 else None) for i in range(60)]
    news = [(3, "tie", "2026-03-05 00:00:00"), (4, "dated", "2026-03-02 00:00:00"), (5, "early", "2026-03-02 00:00:00"),
            (7, "too old", "2026-02-01 00:00:00"), (99, "new", "2026-03-02 00:00:00"), (99, "newer", "2026-03-03 00:00:00"),
            (8, "undated", None), (None, "nobody", "2026-03-09 00:00:00")]
    schema = "id LONG, name STRING, at STRING"
    base, delta = (spark.createDataFrame(r, schema).selectExpr("id", "name", "CAST(at AS TIMESTAMP) AS at") for r in (rows, news))
    name = f"merge_{uuid.uuid4().hex[:8]}"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")  # more than there are buckets
    try:
        table = write_bucketed(base, f"{name}_0", str(tmp_path / "0"), "id", 6)
        merged = merge_bucketed(table, delta, "id", "at", "2026-03-01 00:00:00", 6)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        after = write_bucketed(merged, f"{name}_1", str(tmp_path / "1"), "id", 6, placed=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    above_base, changes = plan.split("FileScan parquet")
    assert "Bucketed: true" in changes and "Exchange" not in above_base and "Exchange" in changes
    found = {r.id: r.name for r in after.collect()}
    want = {i: f"old {i}" for i in range(60)} | {3: "tie", 4: "dated", 99: "newer"}
    assert found == want and after.columns == base.columns
    assert len(list((tmp_path / "1").glob("*.parquet"))) == 6
    assert {r.id: r.name for r in table.collect()} == {i: f"old {i}" for i in range(60)}
