"""Readers and user functions on small files and rows built here."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from quarry.functions.udfs import user_aggregate, vectorized_udf
from quarry.operators.aggregates import geometric_mean
from quarry.operators.dataflow import map_partitions, partition_profile, rebalance, with_row_id
from quarry.sources import files


def test_dropmalformed_rows_do_not_depend_on_columns_read(spark, tmp_path):
    # Made-up CSV: one line with a missing field, one with an extra field.
    path = tmp_path / "in.csv"
    path.write_text("a,b,c\n1,2,3\n4,5\n6,7,8,9\n10,11,12\n", encoding="utf-8")
    df = files.read_csv(spark, str(path))
    assert df.count() == len(df.collect()) == df.select("a").count() == 2
    assert sorted(r.a for r in df.collect()) == ["1", "10"]


def test_read_text_one_row_per_line(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "a.txt").write_text("x y\n\nz\n", encoding="utf-8")
    (tmp_path / "t" / "b.txt").write_text("w\n", encoding="utf-8")
    got = sorted(r.value for r in files.read_text(spark, str(tmp_path / "t" / "*.txt")).collect())
    assert got == ["", "w", "x y", "z"]


def test_csv_typed_by_multiline_ddl(spark, tmp_path):
    path = tmp_path / "typed.txt"
    path.write_text('1|a b |2026-03-01T10:00:00.000001Z\n2|""|\n', encoding="utf-8")
    ddl = "id BIGINT,\n  name STRING,\n  ts TIMESTAMP"
    rows = sorted(files.read_csv_ddl(spark, str(path), ddl, sep="|").collect())
    assert rows[0].id == 1 and rows[0].name == "a b " and rows[0].ts.microsecond == 1
    assert rows[1].ts is None


def test_query_files_runs_sql_on_a_path(spark, small_root):
    out = files.query_files(spark, "parquet", f"{small_root}/ip_blocks.parquet", "SELECT count(*) AS n FROM {src}")
    assert out.first().n == spark.read.parquet(f"{small_root}/ip_blocks.parquet").count()


def test_vectorized_function_and_user_aggregate(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", 8.0), ("b", 3.0), ("b", None)], "k STRING, x DOUBLE")
    plus_one = vectorized_udf(lambda s: s + 1.0, "double")
    assert sorted(r[0] for r in df.select(plus_one("x")).collect() if r[0] is not None) == [3.0, 4.0, 9.0]

    def gm(s: pd.Series) -> float:
        s = s.dropna()
        return float(math.exp(s.apply(math.log).mean())) if len(s) else float("nan")

    udaf = user_aggregate(spark, "gm_py", gm, "double")
    mine = {r.k: r.g for r in df.groupBy("k").agg(udaf("x").alias("g")).collect()}
    built_in = {r.k: r.g for r in df.groupBy("k").agg(geometric_mean("x").alias("g")).collect()}
    assert all(math.isclose(mine[k], built_in[k]) for k in mine)
    df.createOrReplaceTempView("gm_input")
    assert math.isclose(spark.sql("SELECT gm_py(x) FROM gm_input WHERE k = 'a'").first()[0], 4.0)


def test_partition_level_functions(spark):
    df = spark.range(100).repartition(5)

    def square(batches):
        import pyarrow.compute as pc

        for b in batches:
            yield b.append_column("sq", pc.multiply(b.column("id"), b.column("id")))

    out = map_partitions(df, square, "id BIGINT, sq BIGINT")
    assert all(r.sq == r.id * r.id for r in out.collect())
    ids = with_row_id(df)
    assert ids.select("row_id").distinct().count() == 100
    prof = partition_profile(rebalance(df, 4)).collect()
    assert sum(r.rows for r in prof) == 100 and len(prof) == 4
    assert df.select(F.spark_partition_id()).distinct().count() == 5


def test_one_large_csv_file_is_read_by_several_tasks(spark, tmp_path):
    from quarry.session import session_settings

    path = tmp_path / "in.csv"
    path.write_text("a,b\n" + "".join(f"{i},{'x' * 50}\n" for i in range(20_000)), encoding="utf-8")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200k", "spark.sql.files.openCostInBytes": "0"}):
        df = files.read_csv(spark, str(path))
        assert df.rdd.getNumPartitions() > 3 and df.count() == 20_000
        assert files.read_csv(spark, str(path), multi_line=True).rdd.getNumPartitions() == 1


def test_targets_that_hold_an_input_are_refused(spark, tmp_path):
    import pytest

    spark.range(3).coalesce(1).write.parquet(str(tmp_path / "in" / "k=1"))
    df = spark.read.parquet(str(tmp_path / "in"))
    (file,) = (tmp_path / "in" / "k=1").glob("*.parquet")
    for target in (tmp_path / "in", tmp_path / "in" / "k=1", tmp_path, file):
        with pytest.raises(ValueError):
            files.write_parquet(df, str(target), mode="overwrite")
    files.write_parquet(df, str(tmp_path / "in2"))


def test_search_cluster_gets_the_documents_own_fields(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from quarry.sources.documents import write_to_search_cluster

    sent = []
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *args, **kwargs: sent.append(self._df.collect()))
    docs = spark.createDataFrame([("books", "d1", 3, '{"title": "a tale", "version": 9}')], "index STRING, doc_id STRING, version BIGINT, doc STRING")
    write_to_search_cluster(docs, "title STRING, version INT", {"es.nodes": "nowhere"})
    assert [tuple(r) for r in sent[0]] == [("books", "d1", 3, "a tale", 9)]


def test_dates_do_not_depend_on_the_session_zone(spark, odd_root):
    from quarry.plans import logins, orders, sequences, trends, visits
    from quarry.session import session_settings

    jobs = [logins.login_time_dispersion_job, orders.conform_orders_schema_job, orders.daily_volume_spine_job, orders.date_gaps_job,
            orders.active_days_to_sorted_set_job, trends.driver_day_sheet_job, trends.visitor_retention_job, sequences.member_purchase_sequence_job,
            visits.new_visitors_job]
    # Times are compared as seconds: how they are shown does depend on the zone.
    seconds = lambda df: df.selectExpr(*[f"unix_micros({c}) AS {c}" if t == "timestamp" else c for c, t in df.dtypes])
    for job in jobs:
        found = []
        for zone in ("UTC", "America/New_York"):
            with session_settings(spark, {"spark.sql.session.timeZone": zone}):
                found.append(sorted(map(repr, seconds(job(spark, odd_root)).collect())))
        assert found[0] == found[1], job.__name__
