"""Session scratch storage and catalog table maintenance."""

from __future__ import annotations

from pathlib import Path

from quarry.session import CLUSTER_CONF, checkpoint_root, scratch_path
from quarry.sources import catalog


def test_scratch_paths_are_fresh_and_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_cluster_profile_sizes_partitions_for_large_inputs():
    assert int(CLUSTER_CONF["spark.sql.shuffle.partitions"]) >= 1000
    assert CLUSTER_CONF["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "256m"


def test_copy_table_twice_gives_the_same_target(spark, small_root):
    staff = spark.read.parquet(f"{small_root}/staff_base.parquet")
    first = sorted(map(tuple, catalog.copy_table(spark, staff, "staff_copy_twice").collect()))
    (old,) = {f.rsplit("/", 1)[0] for f in spark.table("staff_copy_twice").inputFiles()}
    second = sorted(map(tuple, catalog.copy_table(spark, staff, "staff_copy_twice").collect()))
    assert first == second == sorted(map(tuple, staff.collect()))
    # One folder is left, and a table can be replaced by rows of its own.
    tables = Path(old.removeprefix("file:")).parent
    assert [p.name for p in tables.glob("staff_copy_twice*")] == ["staff_copy_twice"]
    assert catalog.copy_table(spark, spark.table("staff_copy_twice").limit(3), "staff_copy_twice").count() == 3
    spark.sql("DROP TABLE staff_copy_twice")


def test_ingest_appends(spark, small_root, tmp_path):
    staff = spark.read.parquet(f"{small_root}/staff_base.parquet")
    once = catalog.ingest_table(spark, staff, "staff_ingest_twice", str(tmp_path / "t")).count()
    twice = catalog.ingest_table(spark, staff, "staff_ingest_twice", str(tmp_path / "t")).count()
    assert once == staff.count() and twice == 2 * once
    assert catalog.preview_table(spark, "staff_ingest_twice", 5).count() == 5
    spark.sql("DROP TABLE staff_ingest_twice")


def test_command_line_runner_writes_the_job_result(spark, small_root, tmp_path):
    from quarry.__main__ import main

    out = tmp_path / "daily"
    main(["plans.logins:daily_unique_accounts_job", small_root, str(out)])
    assert spark.read.parquet(str(out)).count() == spark.read.parquet(str(out)).select("pt", "province").distinct().count() > 0
